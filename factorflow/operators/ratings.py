"""Rating-log operators: dedupe, validate, upsert, observe, split, number.

All of them are aggregations or projections that Catalyst plans with
partial (map-side) aggregation, so replayed copies and re-rated pairs are
collapsed before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.ratings import is_real_rating
from factorflow.session import fresh_dir

PAIR = ["user_id", "item_id"]
TASK_ROWS = 1 << 18
"""Log rows that one task groups by pair, about."""


def dedupe_by_seq(log: DataFrame) -> DataFrame:
    """One row per seq. Rows equal in seq are replayed copies, so any copy
    may represent them; nulls and NaN are kept as they are."""
    return log.dropDuplicates(["seq"])


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` from the row with the greatest ``order``.

    Each column is an independent ``max_by`` with a fixed-width buffer, so
    the aggregate stays a hash aggregate with a map-side partial step.
    Rows tied on ``order`` must be copies of each other.
    """
    aggs = [F.max(order).alias(order)] + [F.max_by(c, order).alias(c) for c in cols if c != order]
    return df.groupBy(*keys).agg(*aggs)


def with_ids(log: DataFrame) -> DataFrame:
    """Rows that name both a user and an item."""
    return log.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def upsert_ratings(log: DataFrame, extra_cols: tuple[str, ...] = ("batch_no",)) -> DataFrame:
    """Fold a rating log into one current value per (user_id, item_id).

    The row with the greatest seq wins within and across batches; retractions
    and missing values win like any value. Because seq follows arrival, a
    later batch always wins, and folding batch by batch gives the same table.
    """
    return latest_per_key(with_ids(log), PAIR, "seq", ["rating", *extra_cols])


def merge_current(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into a current-ratings table of the same shape."""
    cols = [c for c in state.columns if c not in PAIR + ["seq"]]
    return latest_per_key(state.unionByName(batch.select(*state.columns)), PAIR, "seq", cols)


def observed_ratings(log: DataFrame, min_abs_rating: float = 1.0, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The current rating matrix: the last write per pair, kept only when it
    holds a real rating (non-null, not NaN, |r| >= min_abs_rating)."""
    current = upsert_ratings(log, extra_cols)
    return current.where(is_real_rating("rating", min_abs_rating)).select(*PAIR, "rating", "seq", *extra_cols)


def rating_spans(batches: DataFrame, min_abs_rating: float = 1.0) -> DataFrame:
    """Every rating with the batches during which it is current: (user_id, item_id, rating, since, until).

    ``batches`` is a log whose ``batch_id`` follows ``seq``. The rows with ``since`` <= b < ``until``
    are the observed ratings of its batches up to b. The last write of a pair stays current for good.
    """
    writes = latest_per_key(with_ids(batches), [*PAIR, "batch_id"], "seq", ["rating"])
    following = F.lead("batch_id", 1, (1 << 63) - 1).over(Window.partitionBy(*PAIR).orderBy("batch_id"))
    spans = writes.withColumn("until", following).where(is_real_rating("rating", min_abs_rating))
    return spans.select(*PAIR, "rating", F.col("batch_id").alias("since"), "until")


def holdout_split(observed: DataFrame, modulus: int = 5) -> DataFrame:
    """Deterministic train/test split of observed pairs by their winning seq."""
    return observed.withColumn("is_test", F.pmod(F.col("seq"), F.lit(modulus)) == 0)


def assign_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Label ratings with user/item block, in-block offsets and stratum.

    Blocks are ``id mod B`` in [0, B); offsets are ``id div B`` truncated
    toward zero; stratum = (item_block - user_block) mod B. The B blocks of
    one stratum share no user block and no item block, so they can be
    trained in parallel without conflicts.
    """
    b = F.lit(num_blocks)
    return ratings.withColumns({
        "user_block": F.pmod(F.col("user_id"), b).cast("int"),
        "item_block": F.pmod(F.col("item_id"), b).cast("int"),
        "user_offset": F.expr(f"user_id div {num_blocks}"),
        "item_offset": F.expr(f"item_id div {num_blocks}"),
    }).withColumn("stratum", F.pmod(F.col("item_block") - F.col("user_block"), b).cast("int"))


def dense_row_index(df: DataFrame, *order: Column | str) -> DataFrame:
    """Number rows 0, 1, 2, ... in the given order, with no gaps, as ``row_index``.

    Spark cuts the rows into sorted ranges of about equal size, however far
    apart the values lie. The rows are written with their place in their
    range; the ranges are counted and the counts summed up, the only step that
    one task does, over one row per range. Rows equal in ``order`` are numbered in
    any order.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "row_index")
    # The high bits of this id are the range, the low 33 bits the place in it.
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    index = F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return rows.join(offsets, "_range").withColumn("row_index", index).drop("_range", "_place", "_offset")


def assign_batches(log: DataFrame, batch_size: int) -> DataFrame:
    """Number distinct rows by seq and cut them into fixed-size batches."""
    distinct = dedupe_by_seq(log).select("seq", "user_id", "item_id", "rating")
    numbered = dense_row_index(distinct, "seq")
    return numbered.withColumn("batch_id", F.expr(f"row_index div {batch_size}"))


def latest_by_event_time(log: DataFrame) -> DataFrame:
    """Current rating per pair by client time, ties broken by seq.

    ``differs_from_arrival`` flags pairs where the last arrival is not the
    newest by client time, i.e. a late-synced old rating arrived last.
    """
    rows = with_ids(log).where(F.col("rated_at").isNotNull())
    key = F.struct("rated_at", "seq")
    agg = rows.groupBy(*PAIR).agg(
        F.max_by("rating", key).alias("rating"),
        F.max_by("rated_at", key).alias("rated_at"),
        F.max_by("seq", key).alias("seq"),
        F.max("seq").alias("_last_seq"),
    )
    return agg.withColumn("differs_from_arrival", F.col("_last_seq") != F.col("seq")).drop("_last_seq")


def retracted_pairs(log: DataFrame, min_abs_rating: float = 1.0) -> DataFrame:
    """Pairs whose latest write is not a real rating while an earlier one was,
    with the real value that the retraction removed."""
    real = is_real_rating("rating", min_abs_rating)
    real_seq = F.when(real, F.col("seq"))
    agg = with_ids(log).groupBy(*PAIR).agg(
        F.max("seq").alias("retracted_seq"),
        F.max_by(real, F.col("seq")).alias("_last_real"),
        F.max(real_seq).alias("previous_seq"),
        F.max_by("rating", real_seq).alias("previous_rating"),
    )
    return (agg.where(~F.col("_last_real") & F.col("previous_seq").isNotNull())
            .select(*PAIR, "retracted_seq", "previous_seq", "previous_rating"))


def rating_change_history(log: DataFrame) -> DataFrame:
    """For pairs written under two or more seq: write count, first and last values.

    All rows of a pair meet in one task, in as many parts as the log needs, so a task's memory does not grow with the log.
    """
    parts = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(log.count() / TASK_ROWS))
    rows = with_ids(log).select(*PAIR, "seq", "rating").repartition(parts, *PAIR).dropDuplicates([*PAIR, "seq"])
    agg = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("seq").alias("first_seq"),
        F.min_by("rating", "seq").alias("first_rating"),
        F.max("seq").alias("last_seq"),
        F.max_by("rating", "seq").alias("last_rating"),
    )
    return agg.where(F.col("writes") >= 2)


def rating_log_reason(max_rating: float = 5.0) -> Column:
    """First failing validity check of a log row, NULL when the row is valid.

    Null and NaN ratings, 0 and 0.5 are valid: they are missing values that
    retract a pair.
    """
    r = F.col("rating")
    return (F.when(F.col("user_id").isNull(), "null_user")
            .when(F.col("item_id").isNull(), "null_item")
            .when(F.col("item_id") < 0, "bad_item")
            .when(~F.isnan(r) & ((r < 0) | (r > max_rating)), "out_of_range"))


def missing_id_reason() -> Column:
    """Which id a log row lacks, NULL when it names a user and an item."""
    return F.when(F.col("user_id").isNull(), "null_user").when(F.col("item_id").isNull(), "null_item")


def validate_rating_log(log: DataFrame, max_rating: float = 5.0) -> DataFrame:
    """Every distinct seq with its first failing check (``reason``), all columns kept."""
    return dedupe_by_seq(log).withColumn("reason", rating_log_reason(max_rating))


def rebase_ids(pairs: DataFrame, offset: int, cols: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """Shift id columns by ``offset`` (+1: internal to file form; -1 back)."""
    return pairs.withColumns({c: F.col(c) + F.lit(offset) for c in cols})
