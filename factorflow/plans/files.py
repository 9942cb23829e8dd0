"""Jobs over files: the legacy rating export and prediction text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG
from factorflow.operators.ratings import PAIR, with_ids
from factorflow.operators.scoring import predict
from factorflow.plans.model import load_model
from factorflow.plans.scoring import SCORED_QUERIES_CTE_SQL
from factorflow.session import fresh_dir
from factorflow.sources import prediction_files as PF
from factorflow.sources.rating_file import parse_rating_lines, quarantined_lines, valid_ratings
from factorflow.sources.tables import read_table

# The export's lines cleaned, split and classified (reference SQL part).
PARSED_LINES_CTE_SQL = r"""
c AS (
  SELECT file_name, line_no, line,
    CASE WHEN line_no = 1 THEN regexp_replace(t1, '^\x{FEFF}', '') ELSE t1 END AS t
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS t1 FROM rating_lines) x
),
p AS (SELECT *, string_split(t, chr(9)) AS f FROM c),
parsed AS (
  SELECT *, CASE
    WHEN t = '' THEN 'blank'
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
          AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
  END AS reason FROM p
),
file_ratings AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) - 1 AS user_id, CAST(f[2] AS BIGINT) - 1 AS item_id,
    CAST(f[3] AS DOUBLE) AS rating FROM parsed WHERE reason IS NULL
)"""


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))


def load_rating_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the legacy export into typed zero-based ratings.

    Writes ``<out>/ratings`` and ``<out>/quarantine`` (raw line and reason)
    from one pass over the lines; returns the ratings table read back.
    """
    out = out_dir or fresh_dir(spark, "load_rating_file")
    parsed = _parsed(spark, tables_dir)
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    valid_ratings(stored.where(F.col("status") == "valid")).write.mode("overwrite").parquet(f"{out}/ratings")
    quarantined_lines(stored.where(F.col("status") == "quarantine")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings").select("file_name", "line_no", "user_id", "item_id", "rating")


LOAD_RATING_FILE_SQL = f"WITH {PARSED_LINES_CTE_SQL} SELECT * FROM file_ratings"


def rating_file_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of the export per file and reason."""
    bad = quarantined_lines(_parsed(spark, tables_dir))
    return bad.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))


RATING_FILE_QUARANTINE_REPORT_SQL = f"""WITH {PARSED_LINES_CTE_SQL}
SELECT file_name, reason, count(*) AS lines, min(line_no) AS first_line_no
FROM parsed WHERE reason IS NOT NULL GROUP BY file_name, reason"""


def merge_file_into_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the parsed export and the rating log into one current-ratings
    table, log rows overriding file rows; writes it and returns it read back.

    Each source gets a priority and an order key; one aggregate per pair
    keeps the greatest (priority, order), so the merge is a single shuffle.
    """
    out = out_dir or fresh_dir(spark, "merge_file_into_ratings")
    file_rows = valid_ratings(_parsed(spark, tables_dir)).select(
        *PAIR, "rating", F.lit("file").alias("source"),
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("long").alias("seq"),
                 F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("_order"))
    log_rows = with_ids(read_table(spark, tables_dir, "rating_log")).select(
        *PAIR, "rating", F.lit("log").alias("source"),
        F.struct(F.lit(1).alias("p"), F.col("seq").alias("seq"),
                 F.lit(None).cast("string").alias("f"), F.lit(None).cast("long").alias("l")).alias("_order"))
    merged = file_rows.unionByName(log_rows).groupBy(*PAIR).agg(
        F.max_by("rating", "_order").alias("rating"), F.max_by("source", "_order").alias("source"))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*PAIR, "rating", "source")


MERGE_FILE_INTO_RATINGS_SQL = f"""WITH {PARSED_LINES_CTE_SQL},
lg AS (SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) rn
  FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL) t WHERE rn = 1),
fl AS (SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name DESC, line_no DESC) rn
  FROM file_ratings) t WHERE rn = 1)
SELECT user_id, item_id, rating, 'log' AS source FROM lg
UNION ALL
SELECT user_id, item_id, rating, 'file' FROM fl WHERE NOT EXISTS (
  SELECT 1 FROM lg WHERE lg.user_id = fl.user_id AND lg.item_id = fl.item_id)"""


def write_prediction_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every distinct query with both ids and write tab-separated text
    files with one-based ids and no header; returns the files parsed back."""
    out = out_dir or fresh_dir(spark, "write_prediction_files")
    queries = (read_table(spark, tables_dir, "rating_queries").dropDuplicates(["query_id"])
               .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
               .select("user_id", "item_id"))
    scored = predict(queries, load_model(spark, tables_dir), DEFAULT_CONFIG)
    PF.write_prediction_files(scored, out)
    return PF.read_prediction_files(spark, out)


WRITE_PREDICTION_FILES_SQL = f"""WITH {SCORED_QUERIES_CTE_SQL.replace("FROM rating_queries q",
    "FROM (SELECT DISTINCT ON (query_id) * FROM rating_queries WHERE user_id IS NOT NULL AND item_id IS NOT NULL) q")}
SELECT user_id + 1 AS user_id, item_id + 1 AS item_id, prediction FROM scored"""
