"""Approximate profiles of the rating log in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG
from factorflow.operators import sketches as SK
from factorflow.operators.ratings import dedupe_by_seq, observed_ratings, with_ids
from factorflow.sources.tables import read_table


def approx_heavy_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items drawing at least 1% of all rating events, to plan for skew."""
    events = dedupe_by_seq(read_table(spark, tables_dir, "rating_log").select("seq", "item_id")).where(
        F.col("item_id").isNotNull())
    return SK.heavy_hitters(events, "item_id", min_share).withColumnRenamed("count", "approx_events")


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct raters per item over the whole log."""
    rows = with_ids(read_table(spark, tables_dir, "rating_log"))
    return SK.approx_distinct_per_key(rows, "item_id", "user_id").withColumnRenamed("approx", "approx_users")


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each item's observed ratings."""
    obs = observed_ratings(read_table(spark, tables_dir, "rating_log"), DEFAULT_CONFIG.min_abs_rating)
    return SK.approx_quartiles(obs, "item_id", "rating")
