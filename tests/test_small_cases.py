"""Hand-built cases with known answers, including odd rows."""

import math

import pytest

from factorflow.config import ModelConfig
from factorflow.operators import factors as FX
from factorflow.operators import ratings as R

CFG2 = ModelConfig(rank=2)


def model_df(spark, users, items):
    rows = [("u", k, v) for k, v in users.items()] + [("i", k, v) for k, v in items.items()]
    return spark.createDataFrame(rows, "kind string, id long, features array<double>")


def test_upsert_and_retractions(spark):
    rows = [(0, 0, 0, 2.0), (1, 0, 0, 4.0), (2, 0, 1, 5.0), (3, 0, 1, 0.0), (4, 1, 0, 0.5),
            (5, 1, 1, -2.0), (6, 2, 0, float("nan")), (6, 2, 0, float("nan")), (7, None, 0, 3.0), (8, 3, 3, None)]
    log = spark.createDataFrame([(s, u, i, r, 0) for s, u, i, r in rows],
                                "seq long, user_id long, item_id long, rating double, batch_no long")
    obs = {(r.user_id, r.item_id): r.rating for r in R.observed_ratings(log).collect()}
    assert obs == {(0, 0): 4.0, (1, 1): -2.0}
    cur = {(r.user_id, r.item_id): r.seq for r in R.upsert_ratings(log).collect()}
    assert cur == {(0, 0): 1, (0, 1): 3, (1, 0): 4, (1, 1): 5, (2, 0): 6, (3, 3): 8}
    ret = R.retracted_pairs(log).collect()
    assert [(r.user_id, r.item_id, r.retracted_seq, r.previous_seq, r.previous_rating) for r in ret] == [
        (0, 1, 3, 2, 5.0)]


def test_upsert_batch_by_batch_equals_whole(spark):
    rows = [(s, s % 3, s % 2, float(s % 5), s // 4) for s in range(20)]
    log = spark.createDataFrame(rows, "seq long, user_id long, item_id long, rating double, batch_no long")
    whole = sorted(R.upsert_ratings(log).collect())
    state = R.upsert_ratings(log.where("batch_no = 0"))
    for b in range(1, 5):
        state = R.merge_current(state, R.upsert_ratings(log.where(f"batch_no = {b}")))
    assert sorted(state.select(*whole[0].__fields__).collect()) == whole


def test_blocks_negative_ids_and_law(spark):
    df = spark.createDataFrame([(-1, -1, 3.0), (5, 2, 1.0), (7, 6, 2.0)], "user_id long, item_id long, rating double")
    got = {(r.user_id, r.item_id): r for r in R.assign_blocks(df, 4).collect()}
    r = got[(-1, -1)]
    assert (r.user_block, r.item_block, r.user_offset, r.item_offset, r.stratum) == (3, 3, 0, 0, 0)
    r = got[(5, 2)]
    assert (r.user_block, r.item_block, r.user_offset, r.item_offset, r.stratum) == (1, 2, 1, 0, 1)


def test_dense_row_index_without_gaps(spark):
    seqs = [0, 3, 4, 10, 11, 1 << 21, (1 << 21) + 5, 1 << 40]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = sorted((r.seq, r.row_index) for r in R.dense_row_index(df, "seq").collect())
    assert got == [(s, k) for k, s in enumerate(seqs)]


def test_initial_vector_matches_known_values(spark):
    ids = spark.createDataFrame([("u", 0)], "kind string, id long")
    v = FX.with_init_vectors(ids, 8, 42).first().features
    assert v[0] == 0.4567353934980929 and v[1] == 0.18184740841388702
    assert all(0 <= x < 1 for x in v)


def test_merge_factor_updates_keeps_untouched(spark):
    rows = [("u", 1, 1, [1.0]), ("u", 2, 1, [2.0]), ("u", 1, 3, [3.0]), ("u", 3, 3, None), ("u", 2, 3, None)]
    df = spark.createDataFrame([(k, i, v, f, None) for k, i, v, f in rows],
                               "kind string, id long, version long, features array<double>, saved_at timestamp_ntz")
    got = {r.id: (r.version, r.features) for r in FX.merge_factor_updates(df, 2, 3).collect()}
    assert got == {1: (3, [3.0]), 2: (1, [2.0]), 3: (3, None)}


def test_row_index_is_dense_for_values_far_apart(spark):
    from factorflow.operators.ratings import dense_row_index

    keys = [k * k * 10**12 - 5 * 10**17 for k in range(3000)]
    rows = dense_row_index(spark.createDataFrame([(k,) for k in reversed(keys)], "seq long").repartition(7), "seq").collect()
    assert [r.seq for r in sorted(rows, key=lambda r: r.row_index)] == keys
    assert sorted(r.row_index for r in rows) == list(range(3000))
    assert dense_row_index(spark.createDataFrame([], "seq long"), "seq").count() == 0
