"""The distributed epoch equals sequential SGD in (stratum, user, item) order."""

import hashlib
import math

import pytest
from factorflow.operators import factors as FX


def initial(kind, i, rank):
    return [int(hashlib.md5(f"42:{kind}:{i}:{f}".encode()).hexdigest()[:8], 16) / 2 ** 32 for f in range(rank)]


def sequential(rows, cfg, epochs, start=None):
    vec = dict(start or {})
    for u, i, _ in rows:
        vec.setdefault(("u", u), initial("u", u, cfg.rank))
        vec.setdefault(("i", i), initial("i", i, cfg.rank))
    b = cfg.num_blocks
    order = sorted(rows, key=lambda x: ((x[1] % b - x[0] % b) % b, x[0], x[1]))
    lr = 2 * cfg.step_size
    for _ in range(epochs):
        for u, i, r in order:
            a, c = vec[("u", u)], vec[("i", i)]
            e = sum(a[f] * c[f] for f in range(cfg.rank)) - r
            vec[("u", u)] = [a[f] - lr * (e * c[f] + cfg.user_reg * a[f]) for f in range(cfg.rank)]
            vec[("i", i)] = [c[f] - lr * (e * a[f] + cfg.item_reg * c[f]) for f in range(cfg.rank)]
    return vec


def made_up_ratings():
    # Made-up ratings with negative ids, a hot item and a hot user.
    rows = {}
    for k in range(400):
        u = (k * 7) % 53 - 3
        i = 50 if k % 4 == 0 else (k * 11) % 37 - 2
        if k % 9 == 0:
            u = 5
        rows[(u, i)] = float(1 + k % 5)
    return [(u, i, r) for (u, i), r in rows.items()]


def planted_ratings(n_users=200, n_items=100, keep=0.3):
    # Made-up planted low-rank data: rating = 1 + (4 / 3) * (u . v) with rank-3
    # vectors from the seeded hash under another seed, ~30% of pairs kept.
    def vec(kind, i):
        return [int(hashlib.md5(f"7:{kind}:{i}:{f}".encode()).hexdigest()[:8], 16) / 2 ** 32 for f in range(3)]
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            h = int(hashlib.md5(f"keep:{u}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
            if h < keep:
                r = 1 + (4 / 3) * sum(a * b for a, b in zip(vec("u", u), vec("i", i)))
                test = int(hashlib.md5(f"test:{u}:{i}".encode()).hexdigest()[:8], 16) % 5 == 0
                rows.append((u, i, r, test))
    return rows


def test_start_vectors_read_the_model_once(spark):
    model = spark.range(3).selectExpr("'u' as kind", "id", "array(1.0D, 2.0D) as features")
    ratings = spark.createDataFrame([(1, 7, 4.0), (9, 7, 2.0)], "user_id long, item_id long, rating double")
    start = FX.start_vectors(ratings, model, 2, 42)
    got = {(r.kind, r.id): r.features for r in start.collect()}
    assert got == {**{("u", k): [1.0, 2.0] for k in range(3)}, ("u", 9): initial("u", 9, 2), ("i", 7): initial("i", 7, 2)}
    assert start._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
