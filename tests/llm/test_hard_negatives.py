"""Mined negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from factorflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor_id string"


def plain_search(rows):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        found = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, found), found)
    out = []
    for anchor, (label, a) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, (other, b) in usable.items() if i != anchor and len(a) == len(b))
        for best, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * best <= -100 * s <= 95 * best]
            out += [(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(near[:3], 1)]
    return sorted(out)


def made_up_vectors():
    rng = random.Random(8)
    # Eighths are exact in 32 bits, and coarse steps make many ties.
    rows = [(i, [rng.randint(-4, 8) / 8 for _ in range(6)], i % 3, "x", "y") for i in range(-20, 130)]
    rows += [(200 + i, [0.5] * 6, i % 2, None, None) for i in range(40)]
    rows += [(300, None, 1, None, None), (305, [0.5] * 6, None, None, None), (310, [0.5, None, 1.0, 1.0, 1.0, 1.0], 1, None, None),
             (315, [float("nan")] * 6, 1, None, None), (320, [float("inf")] * 6, 1, None, None), (None, [0.5] * 6, 1, None, None),
             (325, [0.0] * 6, 1, None, None), (330, [0.5, 0.5], 1, None, None), (331, [0.5, 0.25], 1, None, None), (332, [0.25, 0.25], 2, None, None),
             (335, [], 1, None, None), (340, [-0.5] * 6, 7, None, None), rows[5], rows[5], (rows[7][0], [0.125] * 6, 0, None, None)]
    return rows


@pytest.mark.parametrize("block", [4096, 16])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == plain_search(rows)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_too_large_to_be_exact_are_refused(spark):
    rows = spark.createDataFrame([(i, [1e9, 1e9], i % 2, "", "") for i in range(6)], SCHEMA)
    with pytest.raises(Exception, match="too large to be exact"):
        hard_negatives.mine(rows, F.col("vec_id") % 5 == 0).count()
