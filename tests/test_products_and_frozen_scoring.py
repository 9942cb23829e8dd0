"""Top products without useless tiles, and a stream scored with a fixed model."""

import random
from factorflow.operators import tiles
from factorflow.operators.scoring import predict
from factorflow.plans.model import load_model
from tests.oracle import spark_rows


def test_norm_bound_keeps_the_rows_and_skips_tiles(spark, monkeypatch):
    rng = random.Random(6)
    # Made-up vectors: a few long item vectors beat nearly all others; user 0 has no direction, user 1 has rated the best items.
    users = spark.createDataFrame([(u, [rng.random() * (u > 0) for _ in range(4)]) for u in range(60)], "id long, features array<double>")
    items = spark.createDataFrame([(i, [rng.random() * (10.0 if i < 8 else 0.1) for _ in range(4)]) for i in range(80)], "id long, features array<double>")
    rated = spark.createDataFrame([(1, i) for i in range(7)] + [(5, 3), (99, 1)], "left_id long, right_id long")
    scored = []
    monkeypatch.setattr(tiles, "promising_tiles", lambda *sides, find=tiles.promising_tiles: scored.append(find(*sides)) or scored[0])
    found = tiles.rank_top_k(tiles.top_k_products(users, items, 4, 8, 3, rated), 3)
    assert spark_rows(found) == spark_rows(tiles.rank_top_k(tiles.score_tiles(users, items, 4, 8, 3, mask=rated), 3))
    assert 9 <= scored[0].count() < 8 * 9 / 2
