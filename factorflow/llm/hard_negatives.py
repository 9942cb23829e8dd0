"""Hard negatives for contrastive training of embedding models.

An anchor's positives are its best-scoring rows of the same label. A hard negative of a positive is a
row of another label whose score lies in a window below the positive's: close enough to teach
something, not so close that it is probably a positive without the label.

Scores are inner products of whole numbers, so results never depend on the order of sums. Two passes
score anchors against rows, both in groups of bounded size: the first finds every anchor's positives,
among rows of its label only. These fix its windows, and the second finds the best rows of other labels
in each window. What is found so far in a window narrows it, so nearly all scores cost two comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.vectors import all_finite
from factorflow.llm.common import written
from factorflow.operators.nearest import ROWS, Best, Products, by_id, column, groups_for, search, steps

BLOCK = 4096
"""Rows in a group at least, about, if the table has as many."""
EXACT = 2 ** 50
"""Scores stay below this, so that doubles hold them exactly."""
EXACT_SHORT = 2 ** 24
"""The same for 32-bit numbers, which multiply twice as fast."""
POSITIVE_SCHEMA = "anchor_id long, other_id long, score long"
NEGATIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
         id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor and positive.

    A component x counts as floor(scale * x). ``window`` is the lowest and highest percentage of the positive's
    score that a negative may have. Higher scores come first, equal ones by smaller id. An anchor with fewer
    positives or negatives gets those it has, so one without any gets no row.

    Rows with a null id, label, vector or component or with a component that is not finite take no part. Rows
    repeated under one id count once, as the one with the smallest label, then vector. Vectors of different
    lengths never meet. Other columns are not read. A score of 2^50 or more is an error.
    """
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(all_finite(vector))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = usable.groupBy(F.col(id).cast("long").alias("id"), is_anchor.alias("is_anchor")).agg(F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"))).alias("row"))
    table = written(one.select("id", "is_anchor", "row.label", "row.vector"), "hard-negatives")
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.coalesce(F.avg(F.size("vector")), F.lit(0)).alias("width")).first()
    groups = groups_for(size.anchors, size.width), groups_for(size.rows, size.width, BLOCK)
    anchors, others = table.where("is_anchor").drop("is_anchor"), table.drop("is_anchor")

    nearest = search(anchors, others, *groups, by_width(best_positives(positives)), POSITIVE_SCHEMA)
    kept = written(best(nearest, positives, "anchor_id"), "positives")
    reach = kept.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("reach"))
    near = search(anchors.join(reach, "id"), others, *groups, by_width(best_negatives(negatives, window)), NEGATIVE_SCHEMA)
    return best(near, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def best(found: DataFrame, count: int, *keys: str) -> DataFrame:
    first = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def by_width(find: Callable) -> Callable:
    """Call ``find`` for the anchors and rows of each vector length, with their vectors as matrices."""
    def kernel(anchors: pa.StructArray, rows: pa.StructArray) -> Iterator[pa.RecordBatch]:
        widths = [pc.list_value_length(side.field("vector")) for side in (anchors, rows)]
        for width in pc.unique(widths[0]):
            mine, others = (side.filter(pc.equal(lengths, width)) for side, lengths in zip((anchors, rows), widths))
            if len(others) and width.as_py():
                others = by_id(others)
                yield from find(mine, others, *exact_vectors(column(mine, "vector"), column(others, "vector")))

    return kernel


def exact_vectors(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the shortest type in which all sums of their products are exact."""
    most = np.prod([max(1.0, np.sqrt(np.einsum("ij,ij->i", x, x).max())) for x in (a, b)])
    if most >= EXACT:
        raise OverflowError("inner products are too large to be exact; use a smaller scale")
    return tuple(x.astype(np.float32 if most < EXACT_SHORT else np.float64, copy=False) for x in (a, b))


def best_positives(count: int) -> Callable:
    """The best rows of the anchor's own label."""
    def find(anchors: pa.StructArray, rows: pa.StructArray, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        labels = column(rows, "label")
        by_label = np.argsort(labels, kind="stable")
        labels, b, ids = labels[by_label], b[by_label], column(rows, "id")[by_label]
        own, a_ids, products = column(anchors, "label"), column(anchors, "id"), Products(a.dtype)
        for label in np.unique(own):
            same = slice(np.searchsorted(labels, label), np.searchsorted(labels, label, "right"))
            b_same, ids_same, members = b[same], ids[same], np.flatnonzero(own == label)
            for first in range(0, len(members), ROWS):
                part = members[first:first + ROWS]
                found = Best(len(part), count)
                for step in steps(len(b_same)):
                    i, j, score = products.between(a[part], b_same[step], found.bar)
                    j = ids_same[step][j]
                    others = a_ids[part[i]] != j
                    found.add(i[others], score[others], j[others])
                slots, scores, others = found.found
                yield batch(anchor_id=a_ids[part[slots]], other_id=others, score=scores)

    return find


def best_negatives(count: int, window: tuple[int, int]) -> Callable:
    """The best rows of another label in the window of each of the anchor's positives, listed in ``reach``."""
    low, high = window

    def find(anchors: pa.StructArray, rows: pa.StructArray, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = pc.list_value_length(anchors.field("reach")).to_numpy()
        positives = anchors.field("reach").flatten()
        owner = np.repeat(np.arange(len(a)), sizes)
        place, width = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes.max()
        positive_ids, positive_scores = np.zeros((2, len(a), width), np.int64)
        positive_ids[owner, place], positive_scores[owner, place] = column(positives, "id"), column(positives, "score")
        lows, highs = np.full((2, len(a), width), [[[np.inf]], [[-np.inf]]])
        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
        opened = (np.arange(width) < sizes[:, None]) & (least <= most)
        lows[opened], highs[opened] = least[opened], most[opened]

        ids, labels, a_ids, own, products = column(rows, "id"), column(rows, "label"), column(anchors, "id"), column(anchors, "label"), Products(a.dtype)
        for first in range(0, len(a), ROWS):
            part = slice(first, first + ROWS)
            found, ends = Best(len(a[part]) * width, count), highs[part]
            for step in steps(len(b)):
                # Scores are whole, so a window without enough rows is open from just below its lowest score.
                bars = np.maximum(found.bar.reshape(-1, width), lows[part] - 1)
                i, j, score = products.between(a[part], b[step], bars.min(axis=1), ends.max(axis=1))
                others = labels[step][j] != own[part][i]
                i, j, score = i[others], j[others], score[others]
                k, slot = np.nonzero((score[:, None] > bars[i]) & (score[:, None] <= ends[i]))
                found.add(i[k] * width + slot, score[k], ids[step][j[k]])
            slots, scores, others = found.found
            anchor, slot = first + slots // width, slots % width
            yield batch(anchor_id=a_ids[anchor], positive_id=positive_ids[anchor, slot], positive_score=positive_scores[anchor, slot], other_id=others, score=scores)

    return find


def batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.astype(np.int64)) for name, values in columns.items()})
