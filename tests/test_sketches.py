"""Sketch results stay inside their stated error bounds (exact counts by DuckDB)."""

import math

from factorflow.plans import sketches as S
from tests.conftest import data_root
from tests.oracle import duck


def test_heavy_items_bounds(spark):
    d = f"{data_root()}/sf0.01"
    got = {r.item_id: r.approx_events for r in S.approx_heavy_items(spark, d).collect()}
    exact = dict(duck(d).sql("SELECT item_id, count(DISTINCT seq) FROM rating_log WHERE item_id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert all(i in got for i, c in exact.items() if c >= 0.01 * n)
    assert all(exact[i] >= 0.005 * n and abs(got[i] - exact[i]) <= 0.005 * n for i in got)


def test_item_reach_bounds(spark):
    d = f"{data_root()}/odd"
    got = {r.item_id: r.approx_users for r in S.approx_item_reach(spark, d).collect()}
    exact = dict(duck(d).sql("SELECT item_id, count(DISTINCT user_id) FROM rating_log WHERE user_id IS NOT NULL "
                             "AND item_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(got[i] == c for i, c in exact.items() if c < 100)
    assert sum(abs(got[i] - c) <= 0.05 * c for i, c in exact.items()) >= 0.95 * len(exact)


def test_rating_quantile_ranks(spark):
    d = f"{data_root()}/odd"
    lists = dict(duck(d).sql("""
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) rn
                   FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL) t WHERE rn = 1)
        SELECT item_id, list(rating ORDER BY rating) FROM l
        WHERE rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1 GROUP BY 1""").fetchall())
    for r in S.approx_rating_quantiles(spark, d).collect():
        vals = lists[r.item_id]
        assert r.n == len(vals)
        for p, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [k + 1 for k, y in enumerate(vals) if y == x]
            assert min(abs(k - math.ceil(p * len(vals))) for k in ranks) <= max(1, 0.01 * len(vals))
