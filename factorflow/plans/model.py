"""Jobs over the saved model: resolve, snapshot, merge, validate, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG, ModelConfig
from factorflow.operators import factors as FX
from factorflow.operators.fold_in import fold_in
from factorflow.operators.ratings import observed_ratings
from factorflow.plans.sql_parts import FACTORS_CTE_SQL, OBSERVED_CTE_SQL, init_vector_sql
from factorflow.session import fresh_dir
from factorflow.sources.model_store import ModelStore
from factorflow.sources.tables import read_table


def factor_rows(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Both factor tables in long form; with ``dedupe`` replayed rows count once."""
    return FX.factor_table(read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "item_factors"),
                           dedupe)


def servable(spark: SparkSession, tables_dir: str, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Servable factor rows; replayed copies may repeat (they are identical)."""
    rows = factor_rows(spark, tables_dir, dedupe=False)
    return FX.servable_rows(rows, read_table(spark, tables_dir, "model_versions"), config.rank)


def load_model(spark: SparkSession, tables_dir: str, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest finished model: (kind, id, version, features)."""
    return FX.latest_vectors(servable(spark, tables_dir, config))


def latest_finished_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user and item resolved to its servable vector in the newest
    finished version; unfinished versions are ignored even when newer."""
    return load_model(spark, tables_dir)


LATEST_FINISHED_MODEL_SQL = f"WITH {FACTORS_CTE_SQL} SELECT kind, id, version, features FROM model"


def factor_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest finished model with one row per vector element."""
    return FX.long_form(load_model(spark, tables_dir))


FACTOR_LONG_FORM_SQL = f"""
WITH {FACTORS_CTE_SQL}
SELECT kind, id, CAST(f AS INTEGER) AS f, features[f + 1] AS value FROM model, range(8) t(f)
"""


def snapshot_model(spark: SparkSession, tables_dir: str, as_of: int = 5, out_dir: str | None = None) -> DataFrame:
    """Materialize the model state as of one version, rows as stored, and
    write it as a table. Returns the table read back."""
    out = out_dir or fresh_dir(spark, "snapshot_model")
    rows = factor_rows(spark, tables_dir, dedupe=False)
    snap = FX.snapshot(rows, as_of).select("kind", "id", "version", "features", "saved_at")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SNAPSHOT_MODEL_SQL = """
SELECT kind, id, version, features, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn FROM (
    SELECT 'u' AS kind, user_id AS id, version, features, saved_at FROM user_factors WHERE version <= 5
    UNION ALL
    SELECT 'i' AS kind, item_id AS id, version, features, saved_at FROM item_factors WHERE version <= 5
  ) t
) s WHERE rn = 1
"""


def merge_factor_updates(spark: SparkSession, tables_dir: str, old_version: int = 5, new_version: int = 7) -> DataFrame:
    """One version's changed vectors applied over the previous snapshot."""
    return FX.merge_factor_updates(factor_rows(spark, tables_dir), old_version, new_version)


MERGE_FACTOR_UPDATES_SQL = f"""
WITH {FACTORS_CTE_SQL},
old AS (
  SELECT kind, id, version, features FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn FROM factors WHERE version <= 5
  ) t WHERE rn = 1
),
new AS (SELECT kind, id, version, features FROM factors WHERE version = 7)
SELECT coalesce(n.kind, o.kind) AS kind, coalesce(n.id, o.id) AS id,
  CASE WHEN n.features IS NOT NULL OR o.id IS NULL THEN n.version ELSE o.version END AS version,
  CASE WHEN n.features IS NOT NULL OR o.id IS NULL THEN n.features ELSE o.features END AS features
FROM old o FULL OUTER JOIN new n ON o.kind = n.kind AND o.id = n.id
"""


def validate_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every saved factor row; rejected rows go to a quarantine table.

    Returns (kind, id, version, reason) with a NULL reason for servable rows.
    """
    out = out_dir or fresh_dir(spark, "validate_factors")
    checked = FX.validate_factors(factor_rows(spark, tables_dir), read_table(spark, tables_dir, "model_versions"))
    status = F.when(F.col("reason").isNull(), "servable").otherwise("quarantine")
    (checked.select("kind", "id", "version", "features", "saved_at", "reason", status.alias("status"))
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return spark.read.parquet(out).select("kind", "id", "version", "reason")


VALIDATE_FACTORS_SQL = f"""
WITH {FACTORS_CTE_SQL}
SELECT f.kind, f.id, f.version,
  CASE WHEN f.features IS NULL THEN 'null_features'
       WHEN m.rank IS NULL OR len(f.features) <> m.rank THEN 'wrong_rank'
       WHEN NOT coalesce(list_bool_and(list_transform(f.features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), true)
         THEN 'non_finite'
       WHEN m.finished_at IS NULL THEN 'unfinished'
  END AS reason
FROM factors f LEFT JOIN model_versions m ON m.version = f.version
"""


def factor_norm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and kind: broken rows and the norm spread of the rest."""
    return FX.factor_norm_report(factor_rows(spark, tables_dir), DEFAULT_CONFIG.rank)


FACTOR_NORM_REPORT_SQL = f"""
WITH {FACTORS_CTE_SQL},
f AS (
  SELECT *, features IS NOT NULL AND len(features) = 8 AS good_len,
    coalesce(list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), true) AS fin
  FROM factors
),
g AS (SELECT *, CASE WHEN good_len AND fin THEN sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) END AS nrm FROM f)
SELECT version, kind, count(*) AS rows,
  count(*) FILTER (WHERE features IS NULL) AS null_features,
  count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> 8) AS wrong_length,
  count(*) FILTER (WHERE good_len AND NOT fin) AS non_finite,
  avg(nrm) AS mean_norm, max(nrm) AS max_norm
FROM g GROUP BY version, kind
"""


def model_version_diff(spark: SparkSession, tables_dir: str, from_version: int = 5, to_version: int = 7) -> DataFrame:
    """How far each vector moved between two finished versions."""
    return FX.model_version_diff(servable(spark, tables_dir), from_version, to_version, DEFAULT_CONFIG.rank)


MODEL_VERSION_DIFF_SQL = f"""
WITH {FACTORS_CTE_SQL},
a AS (SELECT kind, id, features FROM (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) rn
      FROM servable WHERE version <= 5) t WHERE rn = 1),
b AS (SELECT kind, id, features FROM (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) rn
      FROM servable WHERE version <= 7) t WHERE rn = 1)
SELECT b.kind, b.id,
  CASE WHEN a.id IS NULL THEN 'new' WHEN a.features = b.features THEN 'same' ELSE 'changed' END AS status,
  CASE WHEN a.id IS NOT NULL THEN sqrt({" + ".join(f"(b.features[{i}] - a.features[{i}]) * (b.features[{i}] - a.features[{i}])" for i in range(1, 9))}) END AS distance
FROM b LEFT JOIN a ON a.kind = b.kind AND a.id = b.id
"""


def init_factors(spark: SparkSession, tables_dir: str, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seeded initial vectors for observed ids that the model lacks."""
    obs = observed_ratings(read_table(spark, tables_dir, "rating_log"), config.min_abs_rating)
    return FX.init_factors(obs, load_model(spark, tables_dir, config), config.rank, config.seed)


INIT_FACTORS_SQL = f"""
WITH {OBSERVED_CTE_SQL}, {FACTORS_CTE_SQL},
ids AS (SELECT DISTINCT 'u' AS kind, user_id AS id FROM observed UNION SELECT DISTINCT 'i', item_id FROM observed),
missing AS (SELECT * FROM ids WHERE NOT EXISTS (SELECT 1 FROM model m WHERE m.kind = ids.kind AND m.id = ids.id))
SELECT kind, id, {init_vector_sql("kind", "id")} AS features FROM missing
"""


def export_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest finished model as one factor table partitioned by
    kind, plus a one-row manifest naming the exported model version.

    Returns the factor table read back from storage.
    """
    out = out_dir or fresh_dir(spark, "export_model")
    model = load_model(spark, tables_dir).select("kind", "id", "version", "features")
    model.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/factors")
    FX.newest_finished_version(read_table(spark, tables_dir, "model_versions")).write.mode("overwrite").parquet(
        f"{out}/manifest")
    return read_exported_model(spark, out)


def read_exported_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a model written by :func:`export_model`."""
    return spark.read.parquet(f"{out_dir}/factors").select("kind", "id", "version", "features")


EXPORT_MODEL_SQL = f"WITH {FACTORS_CTE_SQL} SELECT kind, id, version, features FROM model"


def fold_in_new_ids(spark: SparkSession, tables_dir: str, reg: float = 1e-4, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """A fitted vector for every user and item that was rated but never modelled, to serve them before the next training."""
    observed = observed_ratings(read_table(spark, tables_dir, "rating_log"), config.min_abs_rating)
    return fold_in(observed, load_model(spark, tables_dir, config), config.rank, reg)


def compact_model_store(spark: SparkSession, tables_dir: str, keep: int = 3, config: ModelConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Rewrite the saved model as a smaller store that serves its last versions unchanged. Returns the rows of the new store."""
    old = ModelStore(spark, fresh_dir(spark, "no-versions-of-its-own"), tables_dir)
    new = old.compact(out_dir or fresh_dir(spark, "compact_model_store"), config.rank, keep)
    return FX.factor_table(new.user_factors, new.item_factors, dedupe=False)


COMPACT_MODEL_STORE_SQL = f"""
WITH {FACTORS_CTE_SQL},
base AS (
  SELECT min(version) AS base FROM (SELECT version FROM model_versions WHERE finished_at IS NOT NULL ORDER BY version DESC LIMIT 3) t
)
SELECT kind, id, greatest(version, base) AS version, features, saved_at FROM (
  SELECT s.kind, s.id, s.version, s.features, f.saved_at, base,
    row_number() OVER (PARTITION BY s.kind, s.id, greatest(s.version, base) ORDER BY s.version DESC) AS rn
  FROM servable s JOIN factors f ON f.kind = s.kind AND f.id = s.id AND f.version = s.version, base
) t WHERE rn = 1
"""
