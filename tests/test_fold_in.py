"""Fitted vectors of new ids against a plain regularized solve per id."""

import random

import numpy as np
import pytest

from factorflow.operators.fold_in import fold_in
from factorflow.plans.model import fold_in_new_ids, load_model
from factorflow.plans.ratings import observed_ratings


def plain_solve(ratings, model, rank, reg):
    rows = {}
    for user, item, rating in ratings:
        if ("u", user) not in model and ("i", item) in model:
            rows.setdefault(("u", user), []).append((model["i", item], rating))
        if ("i", item) not in model and ("u", user) in model:
            rows.setdefault(("i", item), []).append((model["u", user], rating))
    out = {}
    for key, pairs in rows.items():
        w, r = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        out[key] = (len(pairs), np.linalg.solve(w.T @ w + reg * np.eye(rank), w.T @ r))
    return out


def assert_fitted(found, want, rel=1e-7):
    got = {(r.kind, r.id): r for r in found}
    assert set(got) == set(want) and len(found) == len(want)
    for key, (pairs, x) in want.items():
        assert got[key].pairs == pairs
        assert got[key].features == pytest.approx(x.tolist(), rel=rel, abs=1e-8)


@pytest.mark.parametrize("batch_rows", [7, 10000])
def test_fit_equals_a_plain_solve_in_any_order(spark, batch_rows):
    rng = random.Random(2)
    rank = 3
    model = {(k, i): [rng.random() for _ in range(rank)] for k in "ui" for i in range(20)}
    # New user 50 is hot, users 51 to 60 are new, item 70 is new, and pairs of two new ids do not count.
    ratings = {(50, i): float(rng.randint(1, 5)) for i in range(20)} | {(u, 70): float(rng.randint(1, 5)) for u in range(20)}
    ratings |= {(u, i): 3.0 + i % 2 for u in range(51, 61) for i in rng.sample(range(20), u % 6)} | {(50, 70): 1.0, (61, 71): 2.0, (1, 1): 4.0}
    rows = [(u, i, r) for (u, i), r in ratings.items()]
    frame = spark.createDataFrame([(k, i, v) for (k, i), v in model.items()], "kind string, id long, features array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        for seed in (1, 2):
            random.Random(seed).shuffle(rows)
            found = fold_in(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), frame, rank, 0.01).collect()
            assert_fitted(found, plain_solve(rows, model, rank, 0.01))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert fold_in(spark.createDataFrame([], "user_id long, item_id long, rating double"), frame, rank, 0.01).count() == 0


def test_job_fits_every_new_id(spark, sf001, odd):
    for tables in (sf001, odd):
        model = {(r.kind, r.id): r.features for r in load_model(spark, tables).collect()}
        ratings = [(r.user_id, r.item_id, r.rating) for r in observed_ratings(spark, tables).collect()]
        assert_fitted(fold_in_new_ids(spark, tables).collect(), plain_solve(ratings, model, 8, 1e-4), rel=1e-5)
