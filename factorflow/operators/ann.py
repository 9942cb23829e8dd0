"""Approximate nearest neighbours by cosine: an inverted-file (IVF) index.

Vectors are assigned to their nearest of C centroids. C is sqrt(n) at every
size, so a billion vectors have 32,000 centroids, a few MB in every task. Each vector is stored in its nearest cluster and searched in its
``probes`` nearest clusters, so a query compares against about
probes * n / C vectors instead of n. Clusters are cut into chunks of at
most ``block_size`` vectors, so a hot cluster becomes many bounded tiles.
Vectors that find fewer than k neighbours this way are searched exactly
against all vectors, so every vector with at least k others gets k rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorflow.operators import tiles as TL
from factorflow.session import fresh_dir

# The assignment kernel ships by value, so workers need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ASSIGNED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("home", T.LongType()), T.StructField("probes", T.ArrayType(T.LongType())),
])


def choose_centroids(unit: DataFrame) -> np.ndarray:
    """Unit vectors of the sqrt(n) ids with the smallest id hash."""
    c = max(1, math.ceil(math.sqrt(unit.count())))
    rows = unit.orderBy(F.xxhash64("id"), "id").limit(c).select("unit").collect()
    return np.array([r["unit"] for r in rows], dtype=np.float64)


def refine_centroids(unit: DataFrame, centroids: np.ndarray, rank: int, iterations: int) -> np.ndarray:
    """A few spherical k-means steps: each centroid moves to the normalized
    mean of the unit vectors nearest to it. Only C means reach the driver."""
    for _ in range(iterations):
        assigned = unit.mapInPandas(assign_kernel(centroids, 1), _ASSIGNED)
        means = assigned.groupBy("home").agg(*[
            F.avg(F.get(F.col("features"), f)).alias(f"m{f}") for f in range(rank)]).collect()
        moved = centroids.copy()
        for r in means:
            m = np.array([r[f"m{f}"] for f in range(rank)], dtype=np.float64)
            norm = np.linalg.norm(m)
            if norm > 0:
                moved[int(r["home"])] = m / norm
        centroids = moved
    return centroids


def assign_kernel(centroids: np.ndarray, probes: int):
    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["unit"].to_numpy())
            # A slice of rows at a time: similarities take at most about 32 MB.
            step = max(1, 4_000_000 // len(centroids))
            order = np.concatenate([np.argsort(-(x[at:at + step] @ centroids.T), axis=1, kind="stable")[:, :probes]
                                    for at in range(0, len(x), step)])
            yield pd.DataFrame({"id": pdf["id"], "features": pdf["unit"], "home": order[:, 0].astype("int64"),
                                "probes": [row.astype("int64") for row in order]})
    return kernel


def _chunked(rows: DataFrame, cluster: str, block_size: int) -> DataFrame:
    """Add ``blk`` = cluster * 2^20 + chunk, with chunks of about block_size rows."""
    sizes = rows.groupBy(cluster).agg(F.count(F.lit(1)).alias("_n"))
    j = rows.join(sizes, cluster)
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size)))
    chunk = F.pmod(F.xxhash64("id"), chunks)
    return j.withColumn("blk", F.col(cluster) * F.lit(1 << 20) + chunk).drop("_n")


def approx_cosine_top_k(vectors: DataFrame, rank: int, k: int, probes: int = 6, block_size: int = 2048,
                        kmeans_iterations: int = 4) -> DataFrame:
    """Approximate k most similar other vectors per id: (left_id, right_id, score, rank)."""
    nrm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    # The k-means steps, the assignment and the exact fallback all read the
    # vectors; write them once so their plan is not recomputed each time.
    spark = vectors.sparkSession
    path = fresh_dir(spark, "ann_vectors")
    vectors.select("id", "features", F.transform("features", lambda x: x / nrm).alias("unit")).write.parquet(path)
    stored = spark.read.parquet(path)
    vectors, unit = stored.select("id", "features"), stored.select("id", "unit")
    centroids = refine_centroids(unit, choose_centroids(unit), rank, kmeans_iterations)
    p = min(probes, len(centroids))
    assigned = unit.mapInPandas(assign_kernel(centroids, p), _ASSIGNED)
    members = _chunked(assigned.select("id", "features", F.col("home").alias("cluster")), "cluster", block_size)
    queries = _chunked(assigned.select("id", "features", F.explode("probes").alias("cluster")), "cluster", block_size)
    left = TL.pack_blocks(queries, None, "l", F.col("blk")).withColumn("cluster", F.floor(F.col("l_blk") / (1 << 20)))
    right = TL.pack_blocks(members, None, "r", F.col("blk")).withColumn("cluster", F.floor(F.col("r_blk") / (1 << 20)))
    tile_frame = left.join(right, "cluster")
    found = TL.rank_top_k(TL.score_tile_frame(tile_frame, rank, k, cosine=True, exclude_self=True), k)
    n = vectors.count()
    need = min(k, n - 1)
    counts = found.groupBy("left_id").agg(F.count(F.lit(1)).alias("_c"))
    short = vectors.join(counts, vectors["id"] == counts["left_id"], "left").where(
        F.coalesce(F.col("_c"), F.lit(0)) < need).select("id", "features")
    exact = TL.rank_top_k(TL.score_tiles(short, vectors, rank, block_size, k, cosine=True, exclude_self=True), k)
    kept = found.join(short.select(F.col("id").alias("left_id")), "left_id", "left_anti")
    return kept.unionByName(exact)
