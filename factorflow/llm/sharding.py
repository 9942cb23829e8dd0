"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import BUCKETS, hash_bucket, not_null_key, unpacked, with_start


def shard(docs: DataFrame, n_shards: int = 16, source: str = "source", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (its place in the shard, from 0) to every row.

    Rows are shuffled by a seeded hash within their source and ranked there. The
    rank divided by the size of the source spreads each source evenly over 0 to
    1; sorting all rows by it interleaves the sources in proportion, and cutting
    that order into equal ranges gives every shard the mixture of the whole table.
    Shard sizes differ by one row at most.

    A null source is a source of its own. Null, empty and long texts are rows like
    any other. Rows that are equal in every column are interchangeable. An empty
    table gives an empty result. Input columns named shard or slot are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), not_null_key(F.col(source)).alias("part"), F.lit(1).alias("one"))
    rows = rows.withColumn("shuffle", F.xxhash64(F.lit(seed), "row")).withColumn("bucket", hash_bucket("shuffle"))
    ranked = with_start(rows, "part", "bucket", ["shuffle"], "one")
    spread = ranked.select(
        "row", "one", "shuffle", F.lit(0).alias("all"),
        ((2 * F.col("start") + 1) / (2 * F.col("total"))).alias("fraction"), F.xxhash64("part").alias("source_order"))
    spread = spread.withColumn("bucket", F.floor(F.col("fraction") * BUCKETS).cast("int"))
    placed = with_start(spread, "all", "bucket", ["fraction", "source_order", "shuffle"], "one")
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    cut = placed.withColumn("shard", F.expr(f"cast(start * {n_shards} div total as int)")).withColumn(
        "slot", F.col("start") - first)
    return unpacked(cut, docs.columns, ["shard", "slot"])
