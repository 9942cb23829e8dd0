"""Jobs that measure prediction error on the evaluation set and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.config import DEFAULT_CONFIG
from factorflow.functions.ratings import is_real_rating
from factorflow.functions.vectors import clamp
from factorflow.operators import evaluation as E
from factorflow.operators import factors as FX
from factorflow.operators.ratings import dedupe_by_seq, observed_ratings
from factorflow.operators.scoring import predict
from factorflow.operators.scoring_asof import score_as_of
from factorflow.plans.model import load_model, servable
from factorflow.plans.sql_parts import FACTORS_CTE_SQL, OBSERVED_CTE_SQL, dot_sql, init_vector_sql
from factorflow.sources.tables import read_table

# Evaluation rows scored by the latest finished model (reference SQL part).
SCORED_HOLDOUT_CTE_SQL = f"""{FACTORS_CTE_SQL},
ev AS (SELECT * FROM holdout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
vecs AS (
  SELECT ev.*,
    coalesce(mu.features, {init_vector_sql("'u'", "ev.user_id")}) AS u,
    coalesce(mi.features, {init_vector_sql("'i'", "ev.item_id")}) AS v
  FROM ev
  LEFT JOIN model mu ON mu.kind = 'u' AND mu.id = ev.user_id
  LEFT JOIN model mi ON mi.kind = 'i' AND mi.id = ev.item_id
),
scored AS (SELECT user_id, item_id, rating, {dot_sql("u", "v")} AS prediction FROM vecs)"""


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_ratings").select("user_id", "item_id", "rating")


def _newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.newest_finished_version(read_table(spark, tables_dir, "model_versions"))


def _with_version(spark: SparkSession, tables_dir: str, metric: DataFrame) -> DataFrame:
    """Prefix a one-row metric with the newest finished version (one-row join)."""
    return _newest(spark, tables_dir).crossJoin(metric).select("model_version", "n", "rmse")


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation row: the latest model's prediction and rating - prediction."""
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), DEFAULT_CONFIG)
    return res.select("user_id", "item_id", "rating", "prediction", "residual")


RESIDUALS_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL}
SELECT user_id, item_id, rating, prediction, rating - prediction AS residual FROM scored"""


def evaluate_model_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the latest finished model on the evaluation set."""
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), DEFAULT_CONFIG)
    return _with_version(spark, tables_dir, E.rmse(res))


EVALUATE_MODEL_RMSE_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL}
SELECT (SELECT model_version FROM newest) AS model_version, count(*) AS n,
  sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM scored"""


def clamped_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE with predictions limited to the rating scale."""
    cfg = DEFAULT_CONFIG
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), cfg)
    res = res.withColumn("prediction", clamp(F.col("prediction"), cfg.min_rating, cfg.max_rating))
    return _with_version(spark, tables_dir, E.rmse(res))


CLAMPED_RMSE_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL},
c AS (SELECT rating, least(5.0, greatest(1.0, prediction)) AS p FROM scored)
SELECT (SELECT model_version FROM newest) AS model_version, count(*) AS n,
  sqrt(avg((rating - p) * (rating - p))) AS rmse FROM c"""


def rmse_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the latest finished model for each evaluated item."""
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), DEFAULT_CONFIG)
    return E.rmse(res, by=["item_id"])


RMSE_PER_ITEM_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL}
SELECT item_id, count(*) AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM scored GROUP BY item_id"""


def activity_bucket(activity: F.Column) -> F.Column:
    """0 for no observed ratings, else floor(log2(activity)) + 1."""
    return F.when(activity.isNull() | (activity == 0), F.lit(0)).otherwise(
        (F.floor(F.log2(activity)) + 1).cast("int")).cast("int")


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation RMSE split by how many observed ratings each user has."""
    cfg = DEFAULT_CONFIG
    obs = observed_ratings(read_table(spark, tables_dir, "rating_log"), cfg.min_abs_rating)
    activity = obs.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), cfg)
    res = res.join(activity, "user_id", "left").withColumn("bucket", activity_bucket(F.col("activity")))
    return E.rmse(res, by=["bucket"])


RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL}, {OBSERVED_CTE_SQL},
act AS (SELECT user_id, count(*) AS a FROM observed GROUP BY user_id),
b AS (SELECT s.*, CASE WHEN act.a IS NULL THEN 0 ELSE CAST(floor(log2(act.a)) AS INTEGER) + 1 END AS bucket
      FROM scored s LEFT JOIN act USING (user_id))
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS n,
  sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM b GROUP BY bucket"""


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation RMSE of the global, per-user and per-item mean predictors."""
    obs = observed_ratings(read_table(spark, tables_dir, "rating_log"), DEFAULT_CONFIG.min_abs_rating)
    glob = obs.agg(F.avg("rating").alias("g"))
    users = obs.groupBy("user_id").agg(F.avg("rating").alias("um"))
    items = obs.groupBy("item_id").agg(F.avg("rating").alias("im"))
    ev = E.evaluation_rows(_holdout(spark, tables_dir))
    j = ev.join(users, "user_id", "left").join(items, "item_id", "left").crossJoin(glob)
    preds = {"global_mean": F.col("g"), "user_mean": F.coalesce("um", "g"), "item_mean": F.coalesce("im", "g")}
    stacked = j.select("rating", F.explode(F.array(*[
        F.struct(F.lit(k).alias("method"), v.alias("prediction")) for k, v in preds.items()])).alias("p"))
    stacked = stacked.select("rating", "p.method", "p.prediction")
    metric = stacked.groupBy("method").agg(*E.rmse_aggs(F.col("rating") - F.col("prediction")))
    methods = spark.createDataFrame([(k,) for k in preds], "method string")
    return methods.join(metric, "method", "left").select(
        "method", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmse")


BASELINE_RMSE_SQL = f"""WITH {OBSERVED_CTE_SQL},
g AS (SELECT avg(rating) AS g FROM observed),
um AS (SELECT user_id, avg(rating) AS um FROM observed GROUP BY user_id),
im AS (SELECT item_id, avg(rating) AS im FROM observed GROUP BY item_id),
ev AS (SELECT * FROM holdout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
j AS (SELECT ev.rating, g.g, coalesce(um.um, g.g) AS u, coalesce(im.im, g.g) AS i
      FROM ev LEFT JOIN um USING (user_id) LEFT JOIN im USING (item_id) CROSS JOIN g)
SELECT 'global_mean' AS method, count(*) AS n, sqrt(avg((rating - g) * (rating - g))) AS rmse FROM j
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((rating - u) * (rating - u))) FROM j
UNION ALL SELECT 'item_mean', count(*), sqrt(avg((rating - i) * (rating - i))) FROM j"""


def training_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the latest finished model on the observed ratings it learns from."""
    cfg = DEFAULT_CONFIG
    obs = observed_ratings(read_table(spark, tables_dir, "rating_log"), cfg.min_abs_rating)
    scored = predict(obs.select("user_id", "item_id", "rating"), load_model(spark, tables_dir, cfg), cfg)
    return _with_version(spark, tables_dir, E.rmse(scored))


TRAINING_RMSE_SQL = f"""WITH {OBSERVED_CTE_SQL}, {FACTORS_CTE_SQL},
vecs AS (
  SELECT o.rating,
    coalesce(mu.features, {init_vector_sql("'u'", "o.user_id")}) AS u,
    coalesce(mi.features, {init_vector_sql("'i'", "o.item_id")}) AS v
  FROM observed o
  LEFT JOIN model mu ON mu.kind = 'u' AND mu.id = o.user_id
  LEFT JOIN model mi ON mi.kind = 'i' AND mi.id = o.item_id
),
s AS (SELECT rating, {dot_sql("u", "v")} AS p FROM vecs)
SELECT (SELECT model_version FROM newest) AS model_version, count(*) AS n,
  sqrt(avg((rating - p) * (rating - p))) AS rmse FROM s"""


def rmse_by_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation RMSE of every finished version, to see whether versions improve."""
    cfg = DEFAULT_CONFIG
    mv = read_table(spark, tables_dir, "model_versions")
    by_version = FX.vectors_by_version(servable(spark, tables_dir, cfg), mv)
    done = FX.finished_versions(mv).select(F.col("version").alias("model_version"))
    ev = E.evaluation_rows(_holdout(spark, tables_dir)).crossJoin(done)
    scored = score_as_of(ev, by_version, "model_version", cfg)
    return E.rmse(scored, by=["model_version"])


RMSE_BY_MODEL_VERSION_SQL = f"""WITH {FACTORS_CTE_SQL},
done AS (SELECT version AS model_version FROM model_versions WHERE finished_at IS NOT NULL),
asof_vecs AS (
  SELECT kind, id, model_version, features FROM (
    SELECT s.*, d.model_version, row_number() OVER (PARTITION BY s.kind, s.id, d.model_version ORDER BY s.version DESC) rn
    FROM servable s JOIN done d ON s.version <= d.model_version
  ) t WHERE rn = 1
),
ev AS (SELECT h.*, d.model_version FROM holdout_ratings h CROSS JOIN done d
       WHERE h.rating IS NOT NULL AND NOT isnan(h.rating)),
vecs AS (
  SELECT ev.model_version, ev.rating,
    coalesce(mu.features, {init_vector_sql("'u'", "ev.user_id")}) AS u,
    coalesce(mi.features, {init_vector_sql("'i'", "ev.item_id")}) AS v
  FROM ev
  LEFT JOIN asof_vecs mu ON mu.kind = 'u' AND mu.id = ev.user_id AND mu.model_version = ev.model_version
  LEFT JOIN asof_vecs mi ON mi.kind = 'i' AND mi.id = ev.item_id AND mi.model_version = ev.model_version
),
s AS (SELECT model_version, rating, {dot_sql("u", "v")} AS p FROM vecs)
SELECT model_version, count(*) AS n, sqrt(avg((rating - p) * (rating - p))) AS rmse FROM s GROUP BY model_version"""


def prequential_rmse_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily batch, RMSE of the arriving ratings under the newest finished
    model trained only on earlier batches (test-then-train)."""
    cfg = DEFAULT_CONFIG
    log = read_table(spark, tables_dir, "rating_log")
    mv = read_table(spark, tables_dir, "model_versions")
    rows = dedupe_by_seq(log).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & is_real_rating("rating", cfg.min_abs_rating)
    ).select("batch_no", "user_id", "item_id", "rating")
    done = FX.finished_versions(mv).select("version", "through_batch")
    batches = rows.select("batch_no").distinct()
    pick = (batches.join(done, F.col("through_batch") < F.col("batch_no"), "left")
            .groupBy("batch_no").agg(F.max("version").alias("model_version")))
    # As-of vectors only for the versions some batch is scored with.
    used = mv.join(pick.select(F.col("model_version").alias("version")), "version", "left_semi")
    by_version = FX.vectors_by_version(servable(spark, tables_dir, cfg), used)
    scored = score_as_of(rows.join(pick, "batch_no"), by_version, "model_version", cfg)
    return scored.groupBy("batch_no").agg(F.max("model_version").alias("model_version"),
                                          *E.rmse_aggs(F.col("rating") - F.col("prediction")))


PREQUENTIAL_RMSE_BY_BATCH_SQL = f"""WITH {FACTORS_CTE_SQL},
rows AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM rating_log) d
         WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1),
done AS (SELECT version, through_batch FROM model_versions WHERE finished_at IS NOT NULL),
pick AS (SELECT b.batch_no, (SELECT max(version) FROM done WHERE through_batch < b.batch_no) AS model_version
         FROM (SELECT DISTINCT batch_no FROM rows) b),
asof_vecs AS (
  SELECT kind, id, model_version, features FROM (
    SELECT s.*, d.version AS model_version, row_number() OVER (PARTITION BY s.kind, s.id, d.version ORDER BY s.version DESC) rn
    FROM servable s JOIN done d ON s.version <= d.version
  ) t WHERE rn = 1
),
vecs AS (
  SELECT r.batch_no, p.model_version, r.rating,
    coalesce(mu.features, {init_vector_sql("'u'", "r.user_id")}) AS u,
    coalesce(mi.features, {init_vector_sql("'i'", "r.item_id")}) AS v
  FROM rows r JOIN pick p USING (batch_no)
  LEFT JOIN asof_vecs mu ON mu.kind = 'u' AND mu.id = r.user_id AND mu.model_version = p.model_version
  LEFT JOIN asof_vecs mi ON mi.kind = 'i' AND mi.id = r.item_id AND mi.model_version = p.model_version
),
s AS (SELECT batch_no, model_version, rating, {dot_sql("u", "v")} AS pr FROM vecs)
SELECT batch_no, max(model_version) AS model_version, count(*) AS n,
  sqrt(avg((rating - pr) * (rating - pr))) AS rmse FROM s GROUP BY batch_no"""


def rmse_by_rating_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the latest finished model: per true rating value of the
    evaluation set, the row count, mean prediction and RMSE."""
    res = E.residuals(_holdout(spark, tables_dir), load_model(spark, tables_dir), DEFAULT_CONFIG)
    return res.groupBy("rating").agg(*E.rmse_aggs(F.col("residual")), F.avg("prediction").alias("mean_prediction"))


RMSE_BY_RATING_VALUE_SQL = f"""WITH {SCORED_HOLDOUT_CTE_SQL}
SELECT rating, count(*) AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
  avg(prediction) AS mean_prediction FROM scored GROUP BY rating"""
