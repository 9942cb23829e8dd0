"""Factor-table operators: resolve, snapshot, merge, validate, initialize.

Saved models are delta versions: version 1 holds every id known then, each
later version only the ids it changed. A vector as of version v is the id's
row from the highest qualifying version <= v. Users and items share one
long-form table ``(kind, id, version, features, ...)`` with kind 'u' or 'i',
so every operator below runs once for both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.functions.vectors import (
    all_finite, init_vector, is_servable_vector, norm, element,
)

KEY = ["kind", "id"]


def factor_table(user_factors: DataFrame, item_factors: DataFrame, dedupe: bool = True) -> DataFrame:
    """Union both factor tables as (kind, id, version, features, saved_at).

    Rows equal in (id, version) are replayed copies. With ``dedupe`` they
    count once; resolving a vector by highest version needs no de-duplication
    (copies are identical), which saves a shuffle.
    """
    users = user_factors.select(F.lit("u").alias("kind"), F.col("user_id").alias("id"), "version", "features", "saved_at")
    items = item_factors.select(F.lit("i").alias("kind"), F.col("item_id").alias("id"), "version", "features", "saved_at")
    both = users.unionByName(items)
    return both.dropDuplicates(["kind", "id", "version"]) if dedupe else both


def finished_versions(model_versions: DataFrame) -> DataFrame:
    """Versions whose write completed; only these may be served.

    The version table has one row per model version, a count that grows
    only with training runs, never with data, so it is safe to broadcast.
    """
    return F.broadcast(model_versions.where(F.col("finished_at").isNotNull()))


def servable_rows(factors: DataFrame, model_versions: DataFrame, rank: int) -> DataFrame:
    """Factor rows of finished versions with a non-null, length-``rank``,
    all-finite vector."""
    done = finished_versions(model_versions).select("version")
    return factors.join(done, "version", "left_semi").where(is_servable_vector("features", rank))


def latest_vectors(rows: DataFrame, as_of: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per (kind, id), the row with the highest version (<= ``as_of``)."""
    if as_of is not None:
        rows = rows.where(F.col("version") <= as_of)
    aggs = [F.max("version").alias("version"), F.max_by("features", "version").alias("features")]
    aggs += [F.max_by(c, "version").alias(c) for c in extra]
    return rows.groupBy(*KEY).agg(*aggs)


def latest_finished_model(user_factors: DataFrame, item_factors: DataFrame, model_versions: DataFrame,
                          rank: int) -> DataFrame:
    """Each id's servable vector in the newest finished version:
    (kind, id, version, features)."""
    rows = servable_rows(factor_table(user_factors, item_factors, dedupe=False), model_versions, rank)
    return latest_vectors(rows)


def newest_finished_version(model_versions: DataFrame) -> DataFrame:
    """One row, ``model_version``: the highest finished version (NULL if none)."""
    return model_versions.agg(F.max(F.when(F.col("finished_at").isNotNull(), F.col("version"))).alias("model_version"))


def vectors_by_version(servable: DataFrame, model_versions: DataFrame) -> DataFrame:
    """For every finished version V, each id's vector as of V:
    (kind, id, as_of_version, version, features).

    Rows multiply by the number of finished versions, which is bounded by
    the training history, not by the data.
    """
    done = finished_versions(model_versions).select(F.col("version").alias("as_of_version"))
    pairs = servable.join(done, F.col("version") <= F.col("as_of_version"))
    return pairs.groupBy(*KEY, "as_of_version").agg(
        F.max("version").alias("version"), F.max_by("features", "version").alias("features"))


def snapshot(factors: DataFrame, as_of: int) -> DataFrame:
    """Full model state as of a version, rows taken as stored (dirty included)."""
    return latest_vectors(factors, as_of, extra=("saved_at",))


def kept_versions(model_versions: DataFrame, keep: int) -> list[int]:
    """The newest finished versions, oldest first; the version table has one row per version."""
    newest = model_versions.where(F.col("finished_at").isNotNull()).select("version").orderBy(F.desc("version")).limit(keep)
    return sorted(r.version for r in newest.collect())


def compacted(servable: DataFrame, base: int) -> DataFrame:
    """Fewer factor rows with the same vectors as of ``base`` and of every later version.

    Rows up to ``base`` give way to one per id, the newest, which now counts as
    written by ``base``; later rows stay as they are. Replayed copies count once.
    """
    version = F.greatest(F.col("version"), F.lit(base))
    rows = servable.groupBy(*KEY, version.alias("kept")).agg(F.max_by(F.struct("features", "saved_at"), "version").alias("row"))
    return rows.select(*KEY, F.col("kept").alias("version"), "row.features", "row.saved_at")


def merge_factor_updates(factors: DataFrame, old_version: int, new_version: int) -> DataFrame:
    """Apply the rows written by ``new_version`` over the snapshot as of
    ``old_version``: a new non-null vector replaces the old one, every
    untouched vector is kept."""
    old = snapshot(factors, old_version).select(*KEY, F.col("version").alias("old_version"),
                                                 F.col("features").alias("old_features"))
    new = factors.where(F.col("version") == new_version).select(
        *KEY, F.col("version").alias("new_version"), F.col("features").alias("new_features"))
    merged = old.join(new, KEY, "full")
    take_new = F.col("new_features").isNotNull() | F.col("old_version").isNull()
    return merged.select(
        *KEY,
        F.when(take_new, F.col("new_version")).otherwise(F.col("old_version")).alias("version"),
        F.when(take_new, F.col("new_features")).otherwise(F.col("old_features")).alias("features"),
    )


def factor_reason(rank_col: str = "rank") -> F.Column:
    """First failing check of a saved factor row, NULL when servable."""
    f = F.col("features")
    return (F.when(f.isNull(), "null_features")
            .when(F.col(rank_col).isNull() | (F.size(f) != F.col(rank_col)), "wrong_rank")
            .when(~all_finite(f), "non_finite")
            .when(F.col("finished_at").isNull(), "unfinished"))


def validate_factors(factors: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Every distinct (kind, id, version) with its first failing check."""
    versions = F.broadcast(model_versions.select("version", "rank", "finished_at"))
    return factors.join(versions, "version", "left").withColumn("reason", factor_reason())


def factor_norm_report(factors: DataFrame, rank: int) -> DataFrame:
    """Per (version, kind): rows, null, wrong-length and non-finite vectors,
    and the mean and largest norm of the rest, to spot divergence."""
    f = F.col("features")
    wrong_length = f.isNotNull() & (F.size(f) != rank)
    good_length = f.isNotNull() & (F.size(f) == rank)
    non_finite = good_length & ~all_finite(f)
    clean = good_length & all_finite(f)
    n = F.when(clean, F.sqrt(F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x * x)))
    return factors.groupBy("version", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(f.isNull()).alias("null_features"),
        F.count_if(wrong_length).alias("wrong_length"),
        F.count_if(non_finite).alias("non_finite"),
        F.avg(n).alias("mean_norm"),
        F.max(n).alias("max_norm"),
    )


def model_version_diff(servable: DataFrame, from_version: int, to_version: int, rank: int) -> DataFrame:
    """How far each vector of the ``to`` snapshot moved since ``from``."""
    a = latest_vectors(servable, from_version).select(*KEY, F.col("features").alias("a"))
    b = latest_vectors(servable, to_version).select(*KEY, F.col("features").alias("b"))
    j = b.join(a, KEY, "left")
    diff = F.array(*[element("b", f) - element("a", f) for f in range(rank)])
    dist = norm(diff, rank)
    return j.select(
        *KEY,
        F.when(F.col("a").isNull(), "new").when(F.col("a") == F.col("b"), "same").otherwise("changed").alias("status"),
        F.when(F.col("a").isNotNull(), dist).alias("distance"),
    )


def observed_ids(observed: DataFrame) -> DataFrame:
    """Distinct (kind, id) of a rating table."""
    users = observed.select(F.lit("u").alias("kind"), F.col("user_id").alias("id"))
    items = observed.select(F.lit("i").alias("kind"), F.col("item_id").alias("id"))
    return users.unionByName(items).distinct()


def with_init_vectors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Attach each (kind, id) its seeded initial vector."""
    return ids.withColumn("features", init_vector(F.col("kind"), F.col("id"), rank, seed))


def init_factors(observed: DataFrame, model: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initial vectors for the observed ids that the model lacks."""
    missing = observed_ids(observed).join(model.select(*KEY), KEY, "left_anti")
    return with_init_vectors(missing, rank, seed)


def start_vectors(observed: DataFrame, model: DataFrame, rank: int, seed: int) -> DataFrame:
    """Every id with a model vector or an observed rating: (kind, id, features).

    Model ids keep their vector; ids seen only in ratings get their seeded
    initial vector.
    """
    return completed_vectors(observed_ids(observed), model, rank, seed)


def completed_vectors(ids: DataFrame, model: DataFrame, rank: int, seed: int) -> DataFrame:
    """The model's vectors and initial ones for those distinct (kind, id) that it lacks; the model is read once."""
    both = model.select(*KEY, "features").join(ids, KEY, "full")
    return both.select(*KEY, F.coalesce("features", init_vector(F.col("kind"), F.col("id"), rank, seed)).alias("features"))


def long_form(vectors: DataFrame) -> DataFrame:
    """One row per vector element: (kind, id, f, value)."""
    return vectors.select(*KEY, F.posexplode("features").alias("f", "value")).withColumn("f", F.col("f").cast("int"))
