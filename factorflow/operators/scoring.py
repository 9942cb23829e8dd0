"""Scoring: dot-product predictions for requested pairs and clamping.

A prediction is ``u . v`` with no bias. Ids without a vector follow the
cold-start rule: ``'init'`` scores them from their seeded initial vector
(the default), ``'null'`` leaves the score missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.config import ModelConfig
from factorflow.functions.vectors import clamp, dot, init_vector


def side(model: DataFrame, kind: str, id_name: str, vec_name: str) -> DataFrame:
    """One side of a long-form model as (id_name, vec_name)."""
    return model.where(F.col("kind") == kind).select(F.col("id").alias(id_name), F.col("features").alias(vec_name))


def complete_side(ids: DataFrame, side_df: DataFrame, id_name: str, vec_name: str, kind: str,
                  config: ModelConfig) -> DataFrame:
    """The side's vectors and a seeded initial vector for each non-null id of
    ``ids`` that the side lacks.

    Initial vectors are built once per distinct id, so a hot unknown id
    costs one hash computation, not one per row. The result is a union, not a
    join: the join that reads it then shuffles it plainly, and adaptive
    execution can split a hot id.
    """
    distinct = ids.select(id_name).where(F.col(id_name).isNotNull()).distinct()
    missing = distinct.join(side_df.select(id_name), id_name, "left_anti")
    return side_df.unionByName(missing.withColumn(vec_name, init_vector(kind, F.col(id_name), config.rank, config.seed)))


def attach_vectors(pairs: DataFrame, model: DataFrame, config: ModelConfig, cold_start: str = "init",
                   user_vec: str = "user_vec", item_vec: str = "item_vec") -> DataFrame:
    """Left-join each pair to its user and item vectors.

    Both joins are equi-joins on the id; Catalyst broadcasts a side only
    when its measured size is under the broadcast threshold, and adaptive
    execution splits a hot item's partition on the pair side. Under the
    ``'init'`` rule each side is first completed with initial vectors for
    the pair ids it lacks, so every non-null id finds a vector.

    Items are joined first. A later aggregate by item then has its own
    shuffle, behind a map-side sum, and does not keep the hot item in one task.
    """
    users = side(model, "u", "user_id", user_vec)
    items = side(model, "i", "item_id", item_vec)
    if cold_start == "init":
        users = complete_side(pairs, users, "user_id", user_vec, "u", config)
        items = complete_side(pairs, items, "item_id", item_vec, "i", config)
    elif cold_start != "null":
        raise ValueError(f"unknown cold_start rule {cold_start!r}")
    return pairs.join(items, "item_id", "left").join(users, "user_id", "left")


def predict(pairs: DataFrame, model: DataFrame, config: ModelConfig, cold_start: str = "init",
            out: str = "prediction") -> DataFrame:
    """Score every row of ``pairs`` (duplicates each get a row).

    The score is NULL when either id is NULL. All input columns are kept.
    """
    cols = pairs.columns
    scored = attach_vectors(pairs, model, config, cold_start)
    ids_present = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    pred = F.when(ids_present, dot("user_vec", "item_vec", config.rank))
    return scored.select(*cols, pred.alias(out))


def predict_clamped(pairs: DataFrame, model: DataFrame, config: ModelConfig, cold_start: str = "init") -> DataFrame:
    """Scores limited to [min_rating, max_rating]; a missing score stays missing."""
    scored = predict(pairs, model, config, cold_start)
    return scored.withColumn("clamped", clamp(F.col("prediction"), config.min_rating, config.max_rating))
