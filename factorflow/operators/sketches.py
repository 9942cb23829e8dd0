"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers need not have this package installed: the kernels below are
# shipped with their helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY = T.StructType([T.StructField("key", T.LongType()), T.StructField("count", T.LongType())])


def misra_gries_kernel(counters: int):
    """Per-partition Misra-Gries summary of a ``key`` column.

    Keeps at most ``counters`` keys; each kept count undercounts its key by at
    most n / (counters + 1) for the n rows of the partition. Emits the kept
    (key, count) pairs and one row with a NULL key holding n.
    """

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[int, int] = {}
        n = 0
        for pdf in batches:
            for key, cnt in pdf["key"].value_counts(sort=False).items():
                n += int(cnt)
                table[int(key)] = table.get(int(key), 0) + int(cnt)
                if len(table) > counters:
                    floor = sorted(table.values(), reverse=True)[counters]
                    table = {k: c - floor for k, c in table.items() if c > floor}
        rows = [(k, c) for k, c in table.items()] + [(None, n)]
        yield pd.DataFrame(rows, columns=["key", "count"]).astype({"key": "Int64", "count": "int64"})

    return kernel


def heavy_hitters(keys: DataFrame, key: str, min_share: float, counters: int = 1000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with approximate counts.

    Each partition folds its rows into a Misra-Gries summary of ``counters``
    entries; only the summaries are shuffled. The merged estimate of a key
    undercounts by at most N / (counters + 1), so reporting estimates of at
    least (min_share - 1 / (counters + 1)) * N returns every key with share
    >= min_share and no key below min_share - 2 / (counters + 1).
    Batch-level value counts keep memory at ``counters`` plus one batch.
    """
    summaries = keys.select(F.col(key).alias("key")).mapInPandas(misra_gries_kernel(counters), _SUMMARY)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    total = merged.where(F.col("key").isNull()).select(F.col("count").alias("total"))
    est = merged.where(F.col("key").isNotNull()).join(F.broadcast(total), how="inner")
    threshold = (F.lit(min_share) - F.lit(1.0 / (counters + 1))) * F.col("total")
    return est.where(F.col("count") >= threshold).select(F.col("key").alias(key), F.col("count").cast("long"))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = 12) -> DataFrame:
    """Distinct ``value`` per ``key`` from mergeable HLL sketches.

    The sketch stays in exact coupon mode for small counts, and for large
    ones has a relative standard error of about 1.04 / sqrt(2^lg_k).
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("approx"))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 25th, 50th and 75th percentiles per key.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of bounded size
    per key; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        key, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
