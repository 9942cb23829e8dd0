"""Jobs that score requested pairs with the latest finished model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorflow.config import DEFAULT_CONFIG
from factorflow.operators import scoring as S
from factorflow.plans.model import load_model
from factorflow.plans.sql_parts import FACTORS_CTE_SQL, dot_sql, init_vector_sql
from factorflow.sources.tables import read_table

# Queries joined to their user and item vectors, initial vectors for ids the
# model lacks; shared by the reference SQL of the scoring jobs.
SCORED_QUERIES_CTE_SQL = f"""{FACTORS_CTE_SQL},
vecs AS (
  SELECT q.query_id, q.user_id, q.item_id,
    coalesce(mu.features, {init_vector_sql("'u'", "q.user_id")}) AS u,
    coalesce(mi.features, {init_vector_sql("'i'", "q.item_id")}) AS v
  FROM rating_queries q
  LEFT JOIN model mu ON mu.kind = 'u' AND mu.id = q.user_id
  LEFT JOIN model mi ON mi.kind = 'i' AND mi.id = q.item_id
),
scored AS (
  SELECT query_id, user_id, item_id,
    CASE WHEN user_id IS NOT NULL AND item_id IS NOT NULL THEN {dot_sql("u", "v")} END AS prediction
  FROM vecs
)"""


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested pair scored as u . v; replays and repeats each get a row."""
    queries = read_table(spark, tables_dir, "rating_queries").select("query_id", "user_id", "item_id")
    return S.predict(queries, load_model(spark, tables_dir), DEFAULT_CONFIG)


PREDICT_PAIRS_SQL = f"WITH {SCORED_QUERIES_CTE_SQL} SELECT query_id, user_id, item_id, prediction FROM scored"


def predict_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores limited to the rating scale [1, 5]; missing scores stay missing."""
    queries = read_table(spark, tables_dir, "rating_queries").select("query_id", "user_id", "item_id")
    return S.predict_clamped(queries, load_model(spark, tables_dir), DEFAULT_CONFIG)


PREDICT_CLAMPED_SQL = f"""WITH {SCORED_QUERIES_CTE_SQL}
SELECT query_id, user_id, item_id, prediction,
  CASE WHEN prediction IS NOT NULL THEN least(5.0, greatest(1.0, prediction)) END AS clamped
FROM scored"""
