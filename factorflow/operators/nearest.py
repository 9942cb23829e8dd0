"""Exact search for the best partners of every vector among all vectors of another table.

Both tables are cut into groups of bounded size. Every pair of groups is one task, which holds both in memory
and multiplies them piece by piece. What it has found so far sets a bar for each vector, so nearly all later
products cost one comparison. Only the best partners in each group leave a task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.session import fresh_dir

# Python workers need not have this package installed: the kernels below are
# shipped with their helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_VALUES = 1 << 24
"""Vector elements in a group, about: 128 MB."""
PIECE = 1024
"""Vectors packed into one row."""
TASKS = 32
"""Groups that a table of some size is cut into at least, to keep many tasks busy."""
ROWS = 128
"""Left vectors multiplied at once."""
FIRST, STEP = 64, 8192
"""Right vectors multiplied at once, at first and at most."""
MARGIN = 1e-5
"""More than a cosine of vectors rounded to 32 bits is off."""
FOUND_SCHEMA = "left_id long, right_id long, score double"
OUT_ROWS, OUT_COLUMNS = 16, 4096
"""Left and right vectors whose products leave a task together."""


def groups_for(count: int, width: float, least: int | None = None) -> int:
    """Groups for ``count`` vectors of ``width`` elements; with ``least``, a small table is shared out in groups of about that size."""
    return max(1, math.ceil(count * width / GROUP_VALUES), min(TASKS, math.ceil(count / least)) if least else 1)


def search(left: DataFrame, right: DataFrame, left_groups: int, right_groups: int, kernel: Callable, schema: str) -> DataFrame:
    """Call ``kernel(left, right)`` with the rows of every two groups, as Arrow struct arrays; it gives out record batches.

    Both tables have a column ``id``. Groups are hashed ids, so all rows of an id, however many, are in one group.
    """
    def packed(rows: DataFrame, side: str, groups: int, others: int) -> DataFrame:
        pieces = max(1, math.ceil(rows.count() / groups / PIECE))
        own, piece = F.pmod(F.xxhash64("id"), F.lit(groups)), F.pmod(F.xxhash64(*rows.columns), F.lit(pieces))
        sent = rows.groupBy(own.alias("own"), piece.alias("piece")).agg(F.collect_list(F.struct(*rows.columns)).alias(side))
        return sent.select("own", side, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))

    tile = lambda one, other: (F.col(one) * right_groups + F.col(other)).cast("int").alias("tile")
    rows = packed(left, "left", left_groups, right_groups).select(tile("own", "other"), "left").unionByName(
        packed(right, "right", right_groups, left_groups).select(tile("other", "own"), "right"), allowMissingColumns=True)
    return rows.repartitionById(left_groups * right_groups, "tile").sortWithinPartitions("tile").mapInArrow(by_tile(kernel), schema)


def by_tile(kernel: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, {"left": [], "right": []}

        def finished() -> Iterator[pa.RecordBatch]:
            if held["left"] and held["right"]:
                yield from kernel(*[pa.concat_arrays(held[side]) for side in ("left", "right")])

        for batch in batches:
            for k, tile in enumerate(batch.column("tile").to_pylist()):
                if tile != current:
                    yield from finished()
                    current, held = tile, {"left": [], "right": []}
                for side, parts in held.items():
                    if batch.column(side)[k].is_valid:
                        parts.append(batch.column(side)[k].values)
        yield from finished()

    return run


def column(rows: pa.StructArray, name: str) -> np.ndarray:
    """A column of numbers, or one of equally long vectors as a matrix."""
    values = rows.field(name)
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return values.to_numpy(zero_copy_only=False)


def by_id(rows: pa.StructArray) -> pa.StructArray:
    return rows.take(pa.array(np.argsort(column(rows, "id"), kind="stable")))


def steps(count: int) -> Iterator[slice]:
    """Cut ``count`` rows into slices that grow, so that few rows set the first bar."""
    start, size = 0, FIRST
    while start < count:
        yield slice(start, min(start + size, count))
        start, size = start + size, min(4 * size, STEP)


class Products:
    """Products of ``ROWS`` by ``STEP`` vectors at most, in memory that is used again: fresh memory costs more than the sums."""

    def __init__(self, dtype: type = np.float32):
        self.products = np.empty(ROWS * STEP, dtype)
        self.wanted, self.low_enough = np.empty((2, ROWS * STEP), bool)

    def between(self, a: np.ndarray, b: np.ndarray, bar: np.ndarray, top: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in a, place in b, product) of each product above its row's ``bar`` and not above its ``top``."""
        size, shape = len(a) * len(b), (len(a), len(b))
        products, wanted = self.products[:size], self.wanted[:size]
        np.matmul(a, b.T, out=products.reshape(shape))
        np.greater(products.reshape(shape), self.limit(bar), out=wanted.reshape(shape))
        if top is not None:
            wanted &= np.less_equal(products.reshape(shape), self.limit(top), out=self.low_enough[:size].reshape(shape)).reshape(-1)
        # Few are wanted, so look at eight at a time first.
        whole = size // 8 * 8
        eights = np.flatnonzero(wanted[:whole].view(np.uint64))
        places = np.append((eights[:, None] * 8 + np.arange(8)).reshape(-1), np.arange(whole, size))
        places = places[wanted[places]]
        return *np.divmod(places, len(b)), products[places].astype(np.float64)

    def limit(self, values: np.ndarray) -> np.ndarray:
        """A column to compare with; whole numbers that 32 bits cannot hold exactly lie beyond all exact products."""
        return values.astype(self.products.dtype)[:, None]


class Best:
    """The ``count`` best partners of each slot so far: higher scores first, then smaller ids.

    ``bar`` is what a partner with a greater id than all before must exceed.
    """

    def __init__(self, slots: int, count: int):
        self.count = count
        self.bar = np.full(slots, -np.inf)
        self.found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slots):
            return
        slots, scores, ids = (np.concatenate(both) for both in zip(self.found, (slots, scores, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        last, kept = place == self.count - 1, place < self.count
        self.bar[slots[last]] = scores[last]
        self.found = slots[kept], scores[kept], ids[kept]


def cosine_kernel(count: int) -> Callable:
    def kernel(left: pa.StructArray, right: pa.StructArray) -> Iterator[pa.RecordBatch]:
        right = by_id(right)
        (a_ids, a), (b_ids, b) = ((column(side, "id"), column(side, "features")) for side in (left, right))
        with np.errstate(all="ignore"):
            a_norm, b_norm = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (a, b))
            a_unit, b_unit = ((x / norm[:, None]).astype(np.float32) for x, norm in ((a, a_norm), (b, b_norm)))
            products = Products()
            for first in range(0, len(a), ROWS):
                part = a_unit[first:first + ROWS]
                best = Best(len(part), count)
                for step in steps(len(b)):
                    i, j, _ = products.between(part, b_unit[step], best.bar - MARGIN)
                    x, y = i + first, j + step.start
                    # Summed in element order, as the SQL dot product is.
                    score = a[x, 0] * b[y, 0]
                    for f in range(1, a.shape[1]):
                        score += a[x, f] * b[y, f]
                    score /= a_norm[x] * b_norm[y]
                    good = np.isfinite(score) & (score > best.bar[i]) & (a_ids[x] != b_ids[y])
                    best.add(i[good], score[good], b_ids[y[good]])
                slots, scores, ids = best.found
                yield pa.RecordBatch.from_arrays([pa.array(a_ids[first + slots]), pa.array(ids), pa.array(scores)], ["left_id", "right_id", "score"])

    return kernel


def product_kernel(left: pa.StructArray, right: pa.StructArray) -> Iterator[pa.RecordBatch]:
    """Every product, in small batches: a task holds the vectors, never their products."""
    (a_ids, a), (b_ids, b) = ((column(side, "id"), column(side, "features").T.copy()) for side in (left, right))
    term = np.empty((OUT_ROWS, OUT_COLUMNS))
    for start in range(0, len(b_ids), OUT_COLUMNS):
        ids, some = b_ids[start:start + OUT_COLUMNS], b[:, start:start + OUT_COLUMNS]
        right_ids = pa.array(np.tile(ids, OUT_ROWS))
        for first in range(0, len(a_ids), OUT_ROWS):
            own, part = a_ids[first:first + OUT_ROWS], a[:, first:first + OUT_ROWS]
            with np.errstate(all="ignore"):
                # Summed in element order, as the SQL dot product is.
                scores = np.multiply.outer(part[0], some[0])
                for x, y in zip(part[1:], some[1:]):
                    scores += np.multiply(x[:, None], y, out=term[:len(own), :len(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, len(ids))), right_ids[:scores.size], pa.array(scores.reshape(-1))], ["left_id", "right_id", "score"])


def all_products(left: DataFrame, right: DataFrame, rank: int, least: int = PIECE) -> DataFrame:
    """(left_id, right_id, score) of every left with every right vector.

    Both tables are (id, features), each id once. Only vectors are shuffled: the left ones once per right group, and
    the right ones once per left group. A small left table is shared out in groups of about ``least`` vectors.
    """
    spark, sides = left.sparkSession, []
    for side in (left, right):
        path = fresh_dir(spark, "vectors")
        side.select("id", "features").write.parquet(path)
        sides.append(spark.read.parquet(path))
    return search(*sides, groups_for(sides[0].count(), rank, least), groups_for(sides[1].count(), rank), product_kernel, FOUND_SCHEMA)


def nearest_by_cosine(vectors: DataFrame, rank: int, count: int) -> DataFrame:
    """Candidates (left_id, right_id, score) that hold each vector's ``count`` nearest others.

    ``vectors`` is (id, features), each id once.
    """
    path = fresh_dir(vectors.sparkSession, "vectors")
    vectors.select("id", "features").write.parquet(path)
    vectors = vectors.sparkSession.read.parquet(path)
    n = vectors.count()
    return search(vectors, vectors, groups_for(n, rank, PIECE), groups_for(n, rank), cosine_kernel(count), FOUND_SCHEMA)
