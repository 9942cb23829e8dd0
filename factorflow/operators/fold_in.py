"""Vectors for ids that were rated but never modelled, without another epoch.

A new id's vector is the regularized least-squares fit of its ratings to the vectors of the ids it was
rated with, which stay as they are. Rows (vector, rating) of one id may be replaced by the triangular
factor of their QR decomposition, at most rank + 1 rows with the same solution. Every task does this with
its own rows before the shuffle, so an id with millions of ratings reaches its final task as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.operators.scoring import side

EQUATIONS = "kind string, id long, pairs long, rating double, vector array<double>"
FITTED = "kind string, id long, pairs long, features array<double>"


def fold_in(observed: DataFrame, model: DataFrame, rank: int, reg: float) -> DataFrame:
    """One fitted vector per id of ``observed`` that ``model`` lacks: (kind, id, pairs, features).

    ``features`` is the x that minimizes sum((x . w - rating)^2) + reg * |x|^2 over the id's ratings with modelled
    ids, w being their vectors, and ``pairs`` counts these ratings. An id rated only with other new ids gets no row.
    The result does not depend on other new ids, nor, but for rounding, on the order of the ratings.
    """
    users, items = side(model, "u", "user_id", "vector"), side(model, "i", "item_id", "vector")
    new_users = observed.join(users, "user_id", "left_anti").join(items, "item_id").select(F.lit("u").alias("kind"), F.col("user_id").alias("id"), "rating", "vector")
    new_items = observed.join(items, "item_id", "left_anti").join(users, "user_id").select(F.lit("i").alias("kind"), F.col("item_id").alias("id"), "rating", "vector")
    rows = new_users.unionByName(new_items).select("kind", "id", F.lit(1).cast("long").alias("pairs"), "rating", "vector")
    few = rows.mapInArrow(condenser(rank), EQUATIONS)
    return few.repartition("kind", "id").sortWithinPartitions("kind", "id").mapInArrow(solver(rank, reg), FITTED)


def condensed(equations: np.ndarray) -> np.ndarray:
    """At most as many rows as columns, with the same least-squares solution."""
    return np.linalg.qr(equations, mode="r") if len(equations) > equations.shape[1] else equations


def equations_of(batch: pa.RecordBatch, rank: int) -> np.ndarray:
    """One row per input row: the vector, then the rating."""
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, rank)
    return np.column_stack([vectors, batch.column("rating").to_numpy()])


def runs_of(batch: pa.RecordBatch) -> list[tuple[tuple[str, int], int, int]]:
    """(key, first row, end row) of each run of rows with equal kind and id."""
    ids, users = batch.column("id").to_numpy(), np.array(batch.column("kind").to_pylist(), dtype="U1")
    edges = np.flatnonzero((ids[1:] != ids[:-1]) | (users[1:] != users[:-1])) + 1
    return [((str(users[a]), int(ids[a])), int(a), int(b)) for a, b in zip([0, *edges], [*edges, len(ids)]) if b > a]


def condenser(rank: int):
    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("kind", "ascending"), ("id", "ascending")])
            equations, keep, out = equations_of(batch, rank), np.ones(batch.num_rows, dtype=bool), []
            for (kind, id), first, end in runs_of(batch):
                if end - first > rank + 1:
                    keep[first:end] = False
                    out += [(kind, id, (end - first) * (k == 0), row[-1], row[:-1]) for k, row in enumerate(condensed(equations[first:end]))]
            yield batch.filter(pa.array(keep))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), batch.schema)], schema=batch.schema)

    return condense


def solver(rank: int, reg: float):
    def solve(key: tuple[str, int], pairs: int, equations: np.ndarray) -> tuple:
        # The penalty as equations of its own keeps the digits that the squared matrix would lose.
        penalty = np.hstack([np.sqrt(reg) * np.eye(rank), np.zeros((rank, 1))])
        both = np.concatenate([equations, penalty])
        return *key, pairs, np.linalg.lstsq(both[:, :-1], both[:, -1], rcond=None)[0]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "id", "pairs", "features"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(zip(*rows), types)], names)
        # The last id of a batch may go on in the next one.
        current, pairs, held = None, 0, np.zeros((0, rank + 1))
        for batch in batches:
            equations, counts, done = equations_of(batch, rank), batch.column("pairs").to_numpy(), []
            for key, first, end in runs_of(batch):
                if key != current:
                    if current:
                        done.append(solve(current, pairs, held))
                    current, pairs, held = key, 0, held[:0]
                pairs += int(counts[first:end].sum())
                held = condensed(np.concatenate([held, equations[first:end]]))
            if done:
                yield pack(done)
        if current:
            yield pack([solve(current, pairs, held)])

    return fit
