"""Jobs over the rating log: validation, de-duplication, the current matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG
from factorflow.operators import ratings as R
from factorflow.operators.rating_history import point_in_time_features as history_features
from factorflow.plans.sql_parts import OBSERVED_CTE_SQL
from factorflow.session import fresh_dir
from factorflow.sources.tables import read_table


def validate_rating_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify each distinct seq as valid (reason NULL) or quarantined.

    One pass writes valid rows to ``<out>/status=valid`` and the others,
    with their reason, to ``<out>/status=quarantine``. Returns
    (seq, reason) for every distinct seq, read back from the written table.
    """
    out = out_dir or fresh_dir(spark, "validate_rating_log")
    checked = R.validate_rating_log(read_table(spark, tables_dir, "rating_log"))
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("seq", "reason")


VALIDATE_RATING_LOG_SQL = """
SELECT seq,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN item_id IS NULL THEN 'null_item'
       WHEN item_id < 0 THEN 'bad_item'
       WHEN rating IS NOT NULL AND NOT isnan(rating) AND (rating < 0 OR rating > 5) THEN 'out_of_range'
  END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM rating_log) t
"""


def dedupe_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log with replayed copies removed: one row per seq."""
    return R.dedupe_by_seq(read_table(spark, tables_dir, "rating_log"))


DEDUPE_RATING_LOG_SQL = "SELECT DISTINCT ON (seq) * FROM rating_log"


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current value per pair; the last write wins, retractions included."""
    return R.upsert_ratings(read_table(spark, tables_dir, "rating_log")).select(
        "user_id", "item_id", "rating", "seq", "batch_no")


UPSERT_RATINGS_SQL = f"""
WITH {OBSERVED_CTE_SQL}
SELECT user_id, item_id, rating, seq, batch_no FROM latest
"""


def observed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating matrix: real ratings only, with their winning seq."""
    return R.observed_ratings(read_table(spark, tables_dir, "rating_log"), DEFAULT_CONFIG.min_abs_rating)


OBSERVED_RATINGS_SQL = f"""
WITH {OBSERVED_CTE_SQL}
SELECT user_id, item_id, rating, seq FROM observed
"""


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed pairs with a deterministic test flag: seq mod 5 = 0."""
    return R.holdout_split(observed_ratings(spark, tables_dir))


HOLDOUT_SPLIT_SQL = f"""
WITH {OBSERVED_CTE_SQL}
SELECT user_id, item_id, rating, seq, (seq % 5 = 0) AS is_test FROM observed
"""


def assign_blocks(spark: SparkSession, tables_dir: str, num_blocks: int = DEFAULT_CONFIG.num_blocks) -> DataFrame:
    """Observed ratings labelled with their training block and stratum."""
    obs = observed_ratings(spark, tables_dir).drop("seq")
    return R.assign_blocks(obs, num_blocks)


ASSIGN_BLOCKS_SQL = f"""
WITH {OBSERVED_CTE_SQL},
b AS (
  SELECT user_id, item_id, rating,
    CAST(((user_id % 4) + 4) % 4 AS INTEGER) AS user_block,
    CAST(((item_id % 4) + 4) % 4 AS INTEGER) AS item_block,
    CAST(trunc(user_id / 4) AS BIGINT) AS user_offset,
    CAST(trunc(item_id / 4) AS BIGINT) AS item_offset
  FROM observed
)
SELECT *, CAST((((item_block - user_block) % 4) + 4) % 4 AS INTEGER) AS stratum FROM b
"""


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 40) -> DataFrame:
    """Distinct log rows numbered densely by seq and cut into batches."""
    return R.assign_batches(read_table(spark, tables_dir, "rating_log"), batch_size).select(
        "seq", "user_id", "item_id", "rating", "row_index", "batch_id")


ASSIGN_BATCHES_SQL = """
SELECT seq, user_id, item_id, rating, row_index, row_index // 40 AS batch_id FROM (
  SELECT seq, user_id, item_id, rating, row_number() OVER (ORDER BY seq) - 1 AS row_index
  FROM (SELECT DISTINCT ON (seq) * FROM rating_log) d
) t
"""


def latest_rating_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating per pair by client time, flagging pairs where the
    last arrival is not the newest rating."""
    return R.latest_by_event_time(read_table(spark, tables_dir, "rating_log")).select(
        "user_id", "item_id", "rating", "rated_at", "seq", "differs_from_arrival")


LATEST_RATING_BY_EVENT_TIME_SQL = """
WITH rows AS (
  SELECT * FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, seq DESC) AS rn,
         max(seq) OVER (PARTITION BY user_id, item_id) AS last_seq
  FROM rows
)
SELECT user_id, item_id, rating, rated_at, seq, (last_seq <> seq) AS differs_from_arrival
FROM ranked WHERE rn = 1
"""


def retracted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose latest write removed an earlier real rating."""
    return R.retracted_pairs(read_table(spark, tables_dir, "rating_log"), DEFAULT_CONFIG.min_abs_rating)


RETRACTED_PAIRS_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (seq) * FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
flagged AS (
  SELECT *, (rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1) AS real FROM rows
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn FROM flagged) t
  WHERE rn = 1 AND NOT real
),
prev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
                 FROM flagged WHERE real) t WHERE rn = 1
)
SELECT l.user_id, l.item_id, l.seq AS retracted_seq, p.seq AS previous_seq, p.rating AS previous_rating
FROM last l JOIN prev p USING (user_id, item_id)
"""


def rating_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs written more than once: how often, and first and last values."""
    return R.rating_change_history(read_table(spark, tables_dir, "rating_log"))


RATING_CHANGE_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT ON (seq) * FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
agg AS (
  SELECT user_id, item_id, count(*) AS writes, min(seq) AS first_seq, max(seq) AS last_seq
  FROM rows GROUP BY user_id, item_id HAVING count(*) >= 2
)
SELECT a.user_id, a.item_id, a.writes, a.first_seq, f.rating AS first_rating, a.last_seq, l.rating AS last_rating
FROM agg a JOIN rows f ON f.seq = a.first_seq JOIN rows l ON l.seq = a.last_seq
"""


def rebase_ids(spark: SparkSession, tables_dir: str, offset: int = 1) -> DataFrame:
    """Query pairs shifted from zero-based internal ids to one-based file ids."""
    q = read_table(spark, tables_dir, "rating_queries").select("query_id", "user_id", "item_id")
    return R.rebase_ids(q, offset)


REBASE_IDS_SQL = "SELECT query_id, user_id + 1 AS user_id, item_id + 1 AS item_id FROM rating_queries"


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a ranking model: each rating with its user's and item's history as known just before it."""
    return history_features(read_table(spark, tables_dir, "rating_log"), DEFAULT_CONFIG.min_abs_rating)


# The same totals from one window over each id's whole history.
POINT_IN_TIME_FEATURES_SQL = """WITH log AS (
  SELECT DISTINCT ON (seq) seq, user_id, item_id, rating,
    coalesce(rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1, false) AS is_real
  FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
steps AS (
  SELECT *, lag(is_real) OVER w AS was_real, lag(rating) OVER w AS old FROM log WINDOW w AS (PARTITION BY user_id, item_id ORDER BY seq)
),
d AS (
  SELECT seq, user_id, item_id, rating, is_real, CAST(is_real AS INT) - CAST(coalesce(was_real, false) AS INT) AS n,
    CASE WHEN is_real THEN rating ELSE 0 END - CASE WHEN was_real THEN old ELSE 0 END AS s FROM steps
),
h AS (
  SELECT *, coalesce(sum(n) OVER u, 0) AS un, sum(s) OVER u AS us, coalesce(sum(n) OVER i, 0) AS im, sum(s) OVER i AS iss FROM d
  WINDOW u AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         i AS (PARTITION BY item_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, user_id, item_id, rating, CAST(un AS BIGINT) AS user_ratings, CASE WHEN un > 0 THEN us / un END AS user_mean,
  CAST(im AS BIGINT) AS item_ratings, CASE WHEN im > 0 THEN iss / im END AS item_mean
FROM h WHERE is_real"""
