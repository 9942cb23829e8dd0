"""What was known of a user and an item just before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.ratings import is_real_rating
from factorflow.operators.ratings import PAIR, dedupe_by_seq, dense_row_index, with_ids
from factorflow.session import fresh_dir

SPAN = 1 << 16
"""Log rows whose running totals one task works out."""


def point_in_time_features(log: DataFrame, min_abs_rating: float = 1.0, span: int = SPAN) -> DataFrame:
    """Each real rating of the log with the number and mean of its user's and its item's ratings before it.

    Only rows with a smaller seq count. Every write changes these totals by what it adds and by the pair's
    earlier value, which it replaces, so a re-rating counts once and a retraction takes the rating away.
    Replayed copies count once. Rows added later change nothing.
    """
    real = is_real_rating("rating", min_abs_rating)
    earlier = Window.partitionBy(*PAIR).orderBy("seq")
    value = F.when(real, F.col("rating"))
    rows = dense_row_index(dedupe_by_seq(with_ids(log)).select("seq", *PAIR, "rating"), "seq")
    before = F.lag(value).over(earlier)
    changes = rows.withColumns({
        "span": F.expr(f"row_index div {span}"), "is_real": real,
        "added": value.isNotNull().cast("int") - before.isNotNull().cast("int"),
        "change": F.coalesce(value, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))})
    path = fresh_dir(log.sparkSession, "rating-changes")
    changes.write.parquet(path)
    changes = log.sparkSession.read.parquet(path)
    known = with_totals(with_totals(changes, "user"), "item")
    return known.where("is_real").select("seq", *PAIR, "rating", "user_ratings", "user_mean", "item_ratings", "item_mean")


def with_totals(changes: DataFrame, side: str) -> DataFrame:
    """Add the number and mean of the id's ratings before each row.

    Totals up to each span of the log are summed over the id's few spans, those within a span over its rows, so a
    hot item's history is never in one task.
    """
    key = f"{side}_id"
    spans = changes.groupBy(key, "span").agg(F.sum("added").alias("n"), F.sum("change").alias("total"))
    until = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(key, "span", F.sum("n").over(until).alias("_n"), F.sum("total").over(until).alias("_total"))
    within = Window.partitionBy(key, "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    both = lambda offset, change: F.coalesce(offset, F.lit(0)) + F.coalesce(F.sum(change).over(within), F.lit(0))
    summed = changes.join(offsets, [key, "span"]).withColumns({f"{side}_ratings": both(F.col("_n"), "added"), "_sum": both(F.col("_total"), "change")})
    count = F.col(f"{side}_ratings")
    return summed.withColumn(f"{side}_mean", F.when(count > 0, F.col("_sum") / count)).drop("_n", "_total", "_sum")
