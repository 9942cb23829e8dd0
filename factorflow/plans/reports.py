"""Reporting jobs: activity profiles, skew, lateness, load and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG
from factorflow.operators import reports as RP
from factorflow.operators import factors as FX
from factorflow.operators.ratings import assign_blocks, observed_ratings
from factorflow.plans.model import load_model, servable
from factorflow.plans.sql_parts import FACTORS_CTE_SQL, OBSERVED_CTE_SQL
from factorflow.sources.tables import read_table


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "rating_log")


def _observed(spark, tables_dir, extra=()):
    return observed_ratings(_log(spark, tables_dir), DEFAULT_CONFIG.min_abs_rating, extra_cols=extra)


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of raw rating values, retractions and invalid values included."""
    return RP.rating_value_histogram(_log(spark, tables_dir), DEFAULT_CONFIG.min_abs_rating)


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows,
  coalesce(rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1, false) AS is_observed
FROM (SELECT DISTINCT ON (seq) * FROM rating_log) d GROUP BY rating
"""


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity and rating profile over the observed ratings."""
    return RP.user_rating_stats(_observed(spark, tables_dir, ("rated_at",)))


USER_RATING_STATS_SQL = f"""WITH {OBSERVED_CTE_SQL}
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM observed GROUP BY user_id"""


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item popularity and rating profile over the observed ratings."""
    return RP.item_rating_stats(_observed(spark, tables_dir))


ITEM_RATING_STATS_SQL = f"""WITH {OBSERVED_CTE_SQL}
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
  count(*) / (SELECT count(*) FROM observed) AS share
FROM observed GROUP BY item_id"""


def item_popularity_top_n(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The 100 most-rated items and their share of all observed pairs."""
    return RP.item_popularity_top_n(_observed(spark, tables_dir), n)


ITEM_POPULARITY_TOP_N_SQL = f"""WITH {OBSERVED_CTE_SQL},
c AS (SELECT item_id, count(*) AS ratings FROM observed GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, item_id) AS INTEGER) AS rank, item_id, ratings FROM c)
SELECT rank, item_id, ratings, ratings / (SELECT count(*) FROM observed) AS share FROM r WHERE rank <= 100"""


def batch_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily batch: rows, replays, unusable ids, missing values, late events."""
    return RP.batch_volume_report(_log(spark, tables_dir), DEFAULT_CONFIG.min_abs_rating)


BATCH_VOLUME_REPORT_SQL = """
WITH raw AS (SELECT batch_no, count(*) AS rows FROM rating_log GROUP BY batch_no),
d AS (SELECT DISTINCT ON (seq) * FROM rating_log),
agg AS (
  SELECT batch_no, count(*) AS distinct_seq,
    count(*) FILTER (WHERE user_id IS NULL OR item_id IS NULL) AS null_ids,
    count(*) FILTER (WHERE NOT coalesce(rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1, false)) AS missing,
    count(*) FILTER (WHERE rated_at < arrived_at - INTERVAL 24 HOUR) AS late,
    count(*) FILTER (WHERE rated_at > arrived_at) AS future
  FROM d GROUP BY batch_no
)
SELECT batch_no, rows, distinct_seq, null_ids, missing, late, future FROM raw JOIN agg USING (batch_no)
"""


def rating_matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the observed matrix."""
    return RP.rating_matrix_summary(_observed(spark, tables_dir))


RATING_MATRIX_SUMMARY_SQL = f"""WITH {OBSERVED_CTE_SQL},
s AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS pairs,
        avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating, min(rating) AS min_rating, max(rating) AS max_rating
      FROM observed)
SELECT users, items, pairs, CASE WHEN users * items > 0 THEN pairs / (users * items) END AS density,
  mean_rating, stddev_rating, min_rating, max_rating FROM s"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and items per power-of-two degree bucket, to expose skew."""
    return RP.degree_distribution(_observed(spark, tables_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {OBSERVED_CTE_SQL},
d AS (SELECT 'u' AS kind, count(*) AS degree FROM observed GROUP BY user_id
      UNION ALL SELECT 'i', count(*) FROM observed GROUP BY item_id)
SELECT kind, CAST(floor(log2(degree)) AS INTEGER) AS bucket, count(*) AS ids,
  min(degree) AS min_degree, max(degree) AS max_degree FROM d GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, how late ratings arrive relative to client time."""
    return RP.late_arrival_report(_log(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM rating_log),
l AS (SELECT batch_no, (epoch_us(arrived_at) - epoch_us(rated_at)) / 1e6 AS lag FROM d WHERE rated_at IS NOT NULL)
SELECT batch_no, count(*) AS events, max(lag) AS max_lag_seconds,
  count(*) FILTER (WHERE lag > 3600) AS over_1h, count(*) FILTER (WHERE lag > 86400) AS over_1d,
  count(*) FILTER (WHERE lag < 0) AS negative
FROM l GROUP BY batch_no
"""


def query_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly query batch: requests, replays, repeated pairs and null ids."""
    return RP.query_load_report(read_table(spark, tables_dir, "rating_queries"))


QUERY_LOAD_REPORT_SQL = """
WITH raw AS (SELECT batch_no, count(*) AS rows FROM rating_queries GROUP BY batch_no),
d AS (SELECT DISTINCT ON (query_id) * FROM rating_queries),
agg AS (
  SELECT batch_no, count(*) AS queries,
    count(DISTINCT (user_id, item_id)) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL) AS distinct_pairs,
    count(*) FILTER (WHERE user_id IS NULL OR item_id IS NULL) AS null_ids
  FROM d GROUP BY batch_no
)
SELECT batch_no, rows, queries, distinct_pairs, null_ids FROM raw JOIN agg USING (batch_no)
"""


def block_occupancy(spark: SparkSession, tables_dir: str, num_blocks: int = DEFAULT_CONFIG.num_blocks) -> DataFrame:
    """Observed pairs and distinct ids per block cell, row and column."""
    return RP.block_occupancy(assign_blocks(_observed(spark, tables_dir), num_blocks), num_blocks)


BLOCK_OCCUPANCY_SQL = f"""WITH {OBSERVED_CTE_SQL},
b AS (SELECT user_id, item_id, CAST(((user_id % 4) + 4) % 4 AS INTEGER) AS ub,
             CAST(((item_id % 4) + 4) % 4 AS INTEGER) AS ib FROM observed)
SELECT 'cell' AS level, ub AS user_block, ib AS item_block, count(*) AS ratings,
  count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items FROM b GROUP BY ub, ib
UNION ALL
SELECT 'row', ub, NULL, count(*), count(DISTINCT user_id), count(DISTINCT item_id) FROM b GROUP BY ub
UNION ALL
SELECT 'col', NULL, ib, count(*), count(DISTINCT user_id), count(DISTINCT item_id) FROM b GROUP BY ib"""


def stratum_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per stratum and fullest block for each block count in use."""
    counts = read_table(spark, tables_dir, "model_versions").select("num_blocks").distinct()
    return RP.stratum_balance(_observed(spark, tables_dir), counts)


STRATUM_BALANCE_SQL = f"""WITH {OBSERVED_CTE_SQL},
bs AS (SELECT DISTINCT num_blocks FROM model_versions),
c AS (SELECT bs.num_blocks, ((o.user_id % bs.num_blocks) + bs.num_blocks) % bs.num_blocks AS ub,
             ((o.item_id % bs.num_blocks) + bs.num_blocks) % bs.num_blocks AS ib, count(*) AS n
      FROM observed o CROSS JOIN bs GROUP BY ALL)
SELECT num_blocks, CAST((((ib - ub) % num_blocks) + num_blocks) % num_blocks AS INTEGER) AS stratum,
  sum(n)::BIGINT AS ratings, count(*) AS blocks, max(n) AS max_block_ratings
FROM c GROUP BY ALL"""


def hot_item_partition_report(spark: SparkSession, tables_dir: str, num_blocks: int = 4) -> DataFrame:
    """Items that alone exceed one training block's even share of ratings."""
    return RP.hot_item_partition_report(_observed(spark, tables_dir), num_blocks)


HOT_ITEM_PARTITION_REPORT_SQL = f"""WITH {OBSERVED_CTE_SQL},
c AS (SELECT item_id, count(*) AS ratings FROM observed GROUP BY item_id),
t AS (SELECT count(*) AS total FROM observed)
SELECT item_id, ratings, ratings / total AS share, CAST(((item_id % 4) + 4) % 4 AS INTEGER) AS item_block
FROM c, t WHERE ratings > total / 16.0"""


def holdout_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation pairs that also sit among the observed training ratings."""
    hold = read_table(spark, tables_dir, "holdout_ratings")
    counts = hold.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("holdout_rows"))
    obs = _observed(spark, tables_dir).select("user_id", "item_id", F.col("rating").alias("train_rating"))
    return counts.join(obs, ["user_id", "item_id"]).select("user_id", "item_id", "holdout_rows", "train_rating")


HOLDOUT_LEAK_CHECK_SQL = f"""WITH {OBSERVED_CTE_SQL},
h AS (SELECT user_id, item_id, count(*) AS holdout_rows FROM holdout_ratings GROUP BY ALL)
SELECT h.user_id, h.item_id, h.holdout_rows, o.rating AS train_rating FROM h JOIN observed o USING (user_id, item_id)"""


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries whose user or item has no servable vector in the latest finished model."""
    queries = read_table(spark, tables_dir, "rating_queries").dropDuplicates(["query_id"]).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    model = load_model(spark, tables_dir)
    users = model.where(F.col("kind") == "u").select(F.col("id").alias("user_id"), F.lit(True).alias("uk"))
    items = model.where(F.col("kind") == "i").select(F.col("id").alias("item_id"), F.lit(True).alias("ik"))
    j = queries.join(users, "user_id", "left").join(items, "item_id", "left")
    uk, ik = F.col("uk").isNotNull(), F.col("ik").isNotNull()
    status = (F.when(uk & ik, "both_known").when(ik, "user_unknown").when(uk, "item_unknown")
              .otherwise("both_unknown"))
    return j.withColumn("status", status).groupBy("status").agg(
        F.count(F.lit(1)).alias("queries"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"))


COLD_START_REPORT_SQL = f"""WITH {FACTORS_CTE_SQL},
q AS (SELECT DISTINCT ON (query_id) * FROM rating_queries WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
j AS (SELECT q.*, EXISTS (SELECT 1 FROM model m WHERE m.kind = 'u' AND m.id = q.user_id) AS uk,
             EXISTS (SELECT 1 FROM model m WHERE m.kind = 'i' AND m.id = q.item_id) AS ik FROM q),
s AS (SELECT *, CASE WHEN uk AND ik THEN 'both_known' WHEN ik THEN 'user_unknown' WHEN uk THEN 'item_unknown'
                     ELSE 'both_unknown' END AS status FROM j)
SELECT status, count(*) AS queries, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM s GROUP BY status"""


def stale_factor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with observed ratings that arrived after the batches their
    served vector was trained on, and how many such pairs are pending."""
    obs = _observed(spark, tables_dir, ("batch_no",))
    mv = read_table(spark, tables_dir, "model_versions")
    users = FX.latest_vectors(servable(spark, tables_dir)).where(F.col("kind") == "u").select(
        F.col("id").alias("user_id"), F.col("version").alias("model_version"))
    trained = users.join(F.broadcast(mv.select(F.col("version").alias("model_version"), "through_batch")),
                         "model_version", "left")
    j = obs.join(trained, "user_id", "left")
    pending = F.col("model_version").isNull() | (F.col("batch_no") > F.col("through_batch"))
    agg = j.groupBy("user_id").agg(F.max("model_version").alias("model_version"),
                                   F.count_if(F.coalesce(pending, F.lit(False))).alias("pending"))
    return agg.where(F.col("pending") > 0)


STALE_FACTOR_IDS_SQL = f"""WITH {OBSERVED_CTE_SQL}, {FACTORS_CTE_SQL},
u AS (SELECT m.id AS user_id, m.version AS model_version, v.through_batch FROM model m
      JOIN model_versions v ON v.version = m.version WHERE m.kind = 'u'),
j AS (SELECT o.user_id, u.model_version,
        (u.model_version IS NULL OR o.batch_no > u.through_batch) AS pending FROM observed o LEFT JOIN u USING (user_id))
SELECT user_id, max(model_version) AS model_version, count(*) FILTER (WHERE pending) AS pending
FROM j GROUP BY user_id HAVING count(*) FILTER (WHERE pending) > 0"""
