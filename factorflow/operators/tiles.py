"""Blocked all-pairs scoring for top-k and full score matrices.

Exact top-k over every (row, candidate) pair is a dense product. Instead of
materializing pairs as rows, ids are hashed into blocks of at most
``block_size`` vectors, each block is packed into one row (ids and a flat
array of its vectors), and every (left block, right block) tile is scored
by one NumPy product in a grouped Pandas UDF. Only packed blocks travel;
a tile's work and memory are bounded by ``block_size``^2, whatever the
skew of the ratings. Per-tile top-k rows are merged with a window per id.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorflow.functions.vectors import norm
from factorflow.operators.ratings import dense_row_index
from factorflow.session import fresh_dir

# Python workers need not have this package installed: the kernels below are
# shipped with their helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPK_SCHEMA = T.StructType([
    T.StructField("left_id", T.LongType()), T.StructField("right_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def num_blocks_for(vectors: DataFrame, block_size: int) -> int:
    """Blocks needed so that a block holds about ``block_size`` vectors."""
    return max(1, math.ceil(vectors.count() / block_size))


def hash_block(id_col: F.Column, num_blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(num_blocks)).cast("long")


def pack_blocks(vectors: DataFrame, num_blocks: int | None, prefix: str, block: F.Column | None = None) -> DataFrame:
    """(id, features) -> one row per block: (<prefix>_blk, <prefix>_ids, <prefix>_flat).

    Blocks are ``hash(id) mod num_blocks`` unless a ``block`` column is given.
    """
    blk = block if block is not None else hash_block(F.col("id"), num_blocks)
    packed = vectors.groupBy(blk.alias("blk")).agg(F.sort_array(F.collect_list(F.struct("id", "features"))).alias("m"))
    return packed.select(
        F.col("blk").alias(f"{prefix}_blk"),
        F.transform("m", lambda x: x["id"]).alias(f"{prefix}_ids"),
        F.flatten(F.transform("m", lambda x: x["features"])).alias(f"{prefix}_flat"),
    )


def tiles(left: DataFrame, right: DataFrame, left_blocks: int, right_blocks: int) -> DataFrame:
    """Every (left block, right block) pair as one row, via an equi-join on a
    replicated block key (each left block is repeated once per right block)."""
    lp = pack_blocks(left, left_blocks, "l")
    rp = pack_blocks(right, right_blocks, "r")
    lx = lp.withColumn("r_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(right_blocks - 1).cast("long"))))
    return lx.join(rp, "r_blk")


def dot_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T summed element by element in order, as the SQL dot product is."""
    out = np.multiply.outer(a[:, 0], b[:, 0])
    for f in range(1, a.shape[1]):
        out += np.multiply.outer(a[:, f], b[:, f])
    return out


def top_k_rows(scores: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Per left row, the k best finite scores, ties broken by smaller right id."""
    out_l, out_r, out_s = [], [], []
    order_ids = np.argsort(right_ids, kind="stable")
    s_sorted = scores[:, order_ids]
    r_sorted = right_ids[order_ids]
    for row in range(s_sorted.shape[0]):
        s = s_sorted[row]
        finite = np.isfinite(s)
        if not finite.any():
            continue
        cand = np.nonzero(finite)[0]
        if cand.size > k:
            kth = np.partition(s[cand], cand.size - k)[cand.size - k]
            cand = cand[s[cand] >= kth]
        best = cand[np.lexsort((r_sorted[cand], -s[cand]))][:k]
        out_l.extend([left_ids[row]] * best.size)
        out_r.extend(r_sorted[best].tolist())
        out_s.extend(s[best].tolist())
    return pd.DataFrame({"left_id": pd.Series(out_l, dtype="int64"), "right_id": pd.Series(out_r, dtype="int64"),
                         "score": pd.Series(out_s, dtype="float64")})


def tile_kernel(rank: int, k: int | None, cosine: bool, exclude_self: bool, has_mask: bool):
    """Grouped-map kernel scoring one tile (one row per group)."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        lids = np.asarray(row["l_ids"], dtype=np.int64)
        rids = np.asarray(row["r_ids"], dtype=np.int64)
        a = np.asarray(row["l_flat"], dtype=np.float64).reshape(-1, rank)
        b = np.asarray(row["r_flat"], dtype=np.float64).reshape(-1, rank)
        s = dot_matrix(a, b)
        if cosine:
            na = np.sqrt(np.einsum("ij,ij->i", a, a))
            nb = np.sqrt(np.einsum("ij,ij->i", b, b))
            s = s / np.multiply.outer(na, nb)
        if exclude_self:
            s[np.equal.outer(lids, rids)] = -np.inf
        if has_mask and row["mask_l"] is not None:
            # Blocks are sorted by id and hold every masked id.
            s[np.searchsorted(lids, row["mask_l"]), np.searchsorted(rids, row["mask_r"])] = -np.inf
        if k is None:
            return pd.DataFrame({"left_id": np.repeat(lids, rids.size), "right_id": np.tile(rids, lids.size),
                                 "score": s.reshape(-1)})
        return top_k_rows(s, lids, rids, k)

    return kernel


def score_tiles(left: DataFrame, right: DataFrame, rank: int, block_size: int, k: int | None,
                cosine: bool = False, exclude_self: bool = False, mask: DataFrame | None = None) -> DataFrame:
    """Score left x right vectors blockwise: all pairs (k=None) or each left
    id's k best right ids. ``mask`` holds (left_id, right_id) pairs to skip;
    it names each pair once. Pairs without vectors are dropped first, so a
    tile's mask is never larger than the tile."""
    lb, rb = num_blocks_for(left, block_size), num_blocks_for(right, block_size)
    t = tiles(left, right, lb, rb)
    if mask is not None:
        known = (mask.join(left.select(F.col("id").alias("left_id")), "left_id", "left_semi")
                 .join(right.select(F.col("id").alias("right_id")), "right_id", "left_semi"))
        m = known.select(
            hash_block(F.col("left_id"), lb).alias("l_blk"), hash_block(F.col("right_id"), rb).alias("r_blk"),
            "left_id", "right_id",
        ).groupBy("l_blk", "r_blk").agg(F.collect_list("left_id").alias("mask_l"),
                                         F.collect_list("right_id").alias("mask_r"))
        t = t.join(m, ["l_blk", "r_blk"], "left")
    return score_tile_frame(t, rank, k, cosine, exclude_self, mask is not None)


def score_tile_frame(t: DataFrame, rank: int, k: int | None, cosine: bool = False, exclude_self: bool = False,
                     has_mask: bool = False) -> DataFrame:
    """Score a frame of tiles (l_blk, r_blk, l_ids, l_flat, r_ids, r_flat[, mask_l, mask_r])."""
    kernel = tile_kernel(rank, k, cosine, exclude_self, has_mask)
    return t.groupBy("l_blk", "r_blk").applyInPandas(kernel, TOPK_SCHEMA)


def promising_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of blocks (l_blk, r_blk) in which a product may reach what some left row still needs.

    ``left`` holds (blk, need), ``right`` (blk, norm). A product u . v is at most |u| |v|, so a row needs
    partners with a norm of at least its k-th score so far divided by |u|. The margin covers rounding.
    """
    needs = left.groupBy(F.col("blk").alias("l_blk")).agg(F.min("need").alias("need"))
    norms = right.groupBy(F.col("blk").alias("r_blk")).agg(F.max("norm").alias("norm"))
    # One row per block on both sides; every tile named here costs a product of two whole blocks.
    return needs.join(norms, F.col("norm") * (1 + 1e-9) >= F.col("need")).select("l_blk", "r_blk")


def top_k_products(left: DataFrame, right: DataFrame, rank: int, block_size: int, k: int, mask: DataFrame) -> DataFrame:
    """Each left id's k best right ids by product, without scoring blocks that cannot matter.

    Right vectors are laid in blocks by descending norm. All left vectors meet
    the first block, which gives them a k-th score. Those that need the least come
    together in blocks, and a later right block is scored only for left blocks
    that it may still change. The rows equal those of ``score_tiles``.
    """
    right = dense_row_index(right.withColumn("norm", norm("features", rank)), F.desc("norm"), "id").withColumn("blk", F.expr(f"row_index div {block_size}"))
    first = score_tiles(left, right.where("blk = 0").select("id", "features"), rank, block_size, k, mask=mask)
    best = fresh_dir(left.sparkSession, "first-products")
    rank_top_k(first, k).write.parquet(best)
    first = left.sparkSession.read.parquet(best)
    kth = first.where(F.col("rank") == k).select(F.col("left_id").alias("id"), F.col("score").alias("kth"))
    own = norm("features", rank)
    need = F.when(F.col("kth").isNotNull() & (own > 0), F.col("kth") / own).otherwise(F.lit(float("-inf")))
    left = dense_row_index(left.join(kth, "id", "left").withColumn("need", need), "need", "id").withColumn("blk", F.expr(f"row_index div {block_size}"))
    later = right.where("blk > 0")
    wanted = promising_tiles(left, later)
    masks = (mask.join(left.select(F.col("id").alias("left_id"), F.col("blk").alias("l_blk")), "left_id")
             .join(later.select(F.col("id").alias("right_id"), F.col("blk").alias("r_blk")), "right_id")
             .groupBy("l_blk", "r_blk").agg(F.collect_list("left_id").alias("mask_l"), F.collect_list("right_id").alias("mask_r")))
    frame = (wanted.join(pack_blocks(left, None, "l", F.col("blk")), "l_blk").join(pack_blocks(later, None, "r", F.col("blk")), "r_blk")
             .join(masks, ["l_blk", "r_blk"], "left"))
    return first.drop("rank").unionByName(score_tile_frame(frame, rank, k, has_mask=True))


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-tile candidates into ranks 1..k per left id."""
    w = Window.partitionBy("left_id").orderBy(F.desc("score"), F.asc("right_id"))
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
