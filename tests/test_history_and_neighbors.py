"""Histories before each rating and items liked by the same users, against plain Python."""

import random

import pytest

from factorflow.operators import also_liked, rating_history, ratings


def test_features_know_only_earlier_rows(spark):
    rng = random.Random(5)
    values = [5.0, 3.5, 0.0, None, float("nan"), 1.0, 0.5, 4.0]
    # Made-up log with a hot item, many re-ratings, replays and rows without an id.
    log = [(seq * 10**9, rng.choice([None, 1, 2, 3, 4]), 7 if rng.random() < 0.5 else rng.randint(0, 3), rng.choice(values)) for seq in range(300)]
    want = {}
    for seq, user, item, rating in log:
        if user is None or rating is None or not abs(rating) >= 1:
            continue
        known = {(u, i): r for s, u, i, r in log if s < seq and u is not None}
        real = {pair: r for pair, r in known.items() if r is not None and abs(r) >= 1}
        totals = []
        for side, id in ((0, user), (1, item)):
            own = [r for pair, r in real.items() if pair[side] == id]
            totals += [len(own), sum(own) / len(own) if own else None]
        want[seq] = (user, item, rating, *totals)
    frame = spark.createDataFrame(log + log[40:60], "seq long, user_id long, item_id long, rating double")
    for span in (16, 1 << 16):
        rows = rating_history.point_in_time_features(frame, span=span).collect()
        assert len(rows) == len(want) and {r.seq: tuple(r)[1:] for r in rows} == want


@pytest.mark.parametrize("part,at_once", [(256, 1 << 22), (4, 20)])
def test_common_users_are_counted_whatever_a_user_likes(spark, monkeypatch, part, at_once):
    monkeypatch.setattr(also_liked, "PART", part)
    monkeypatch.setattr(also_liked, "AT_ONCE", at_once)
    rng = random.Random(9)
    likes = {(0, i) for i in range(40)} | {(u, i) for u in range(1, 30) for i in rng.sample(range(40), rng.randint(1, 9))}
    fans = {i: {u for u, j in likes if j == i} for i in range(40)}
    want = []
    for i in fans:
        near = sorted((-len(fans[i] & fans[j]) / len(fans[i] | fans[j]), -len(fans[i] & fans[j]), j) for j in fans if j != i and fans[i] & fans[j])
        want += [(i, rank, j, -common, -similarity) for rank, (similarity, common, j) in enumerate(near[:5], 1)]
    frame = spark.createDataFrame(sorted(likes), "user_id long, item_id long")
    assert sorted(map(tuple, also_liked.also_liked(frame, 5).collect())) == sorted(want)
    assert also_liked.also_liked(frame.limit(0)).count() == 0


def test_only_the_best_partners_of_each_group_leave_a_task(spark, monkeypatch):
    monkeypatch.setattr(also_liked, "PART", 10)
    searches, search = [], also_liked.search
    monkeypatch.setattr(also_liked, "search", lambda *args: searches.append((args, search(*args))) or searches[-1][1])
    # 30 items that all 20 users like meet 30 * 29 times per user.
    likes = spark.range(600).selectExpr("id div 30 as user_id", "id % 30 as item_id")
    assert also_liked.also_liked(likes, 2).count() == 60
    (_, _, groups, others, *_), found = searches[0]
    assert 1 < groups == others <= 4 and found.count() <= 30 * 2 * others


def test_change_history_takes_more_parts_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(ratings, "TASK_ROWS", 10)
    rows = [(seq, seq % 70, 1, float(seq % 5)) for seq in range(150)]
    log = spark.createDataFrame([*rows, *rows[:20], (900, None, 1, 2.0)], "seq long, user_id long, item_id long, rating double")
    found = ratings.rating_change_history(log)
    assert found.rdd.getNumPartitions() == 18
    expected = []
    for user in range(70):
        seqs = range(user, 150, 70)
        expected.append((user, 1, len(seqs), seqs[0], float(seqs[0] % 5), seqs[-1], float(seqs[-1] % 5)))
    assert sorted(map(tuple, found.collect())) == expected
