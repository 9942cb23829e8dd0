"""Round trips of written files, and approximate neighbours against exact ones."""

import numpy as np
from pyspark.sql import functions as F

from factorflow.operators import nearest
from factorflow.operators import tiles as TL
from factorflow.plans import files, model
from factorflow.sources.prediction_files import read_prediction_files, write_prediction_files
from tests.conftest import data_root


def test_prediction_text_round_trip_is_exact(spark, tmp_dir):
    values = [0.1, 1 / 3, 2.5e-7, 123456789.125, -0.0, 25.000000000000004]
    df = spark.createDataFrame([(k, k + 1, v) for k, v in enumerate(values)], "user_id long, item_id long, prediction double")
    write_prediction_files(df, f"{tmp_dir}/p")
    back = {r.user_id: r.prediction for r in read_prediction_files(spark, f"{tmp_dir}/p").collect()}
    assert back == {k + 1: v for k, v in enumerate(values)}
    lines = [r.value for r in spark.read.text(f"{tmp_dir}/p").collect()]
    assert all(len(line.split("\t")) == 3 for line in lines)


def test_export_reads_back_equal(spark, tmp_dir):
    d = f"{data_root()}/odd"
    out = model.export_model(spark, d, out_dir=f"{tmp_dir}/export")
    want = model.load_model(spark, d).select("kind", "id", "version", "features")
    assert sorted(out.collect()) == sorted(want.collect())
    manifest = spark.read.parquet(f"{tmp_dir}/export/manifest").first().model_version
    assert manifest == 7


def test_load_rating_file_partitions_all_lines(spark, tmp_dir):
    d = f"{data_root()}/odd"
    valid = files.load_rating_file(spark, d, out_dir=f"{tmp_dir}/load").count()
    bad = spark.read.parquet(f"{tmp_dir}/load/quarantine").count()
    total = spark.read.parquet(f"{d}/rating_lines.parquet").count()
    assert valid + bad == total and bad > 0


def test_masked_pairs_without_vectors_never_reach_a_tile(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, features array<double>")
    items = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(1, 6)], "id long, features array<double>")
    rated = spark.range(20_000).select(F.lit(1).cast("long").alias("left_id"), (F.col("id") + 5).alias("right_id"))
    top = TL.rank_top_k(TL.score_tiles(users, items, 2, 2, 2, mask=rated), 2)
    assert {(r.left_id, r["rank"], r.right_id) for r in top.collect()} == {(1, 1, 4), (1, 2, 3), (2, 1, 1), (2, 2, 2)}


def test_nearest_vectors_equal_a_plain_search_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_VALUES", 64)
    monkeypatch.setattr(nearest, "PIECE", 8)
    rng = np.random.default_rng(3)
    vectors = {i - 40: v for i, v in enumerate(rng.integers(-3, 6, (150, 2)).astype(float).tolist()) if any(v)}
    # Made-up extremes: squares that overflow or vanish leave no finite cosine.
    vectors |= {900: [1e200, 1e200], 901: [1e-200, 0.0]}
    found = TL.rank_top_k(nearest.nearest_by_cosine(spark.createDataFrame(list(vectors.items()), "id long, features array<double>"), 2, 5), 5)
    expected = []
    for i, (a, b) in vectors.items():
        scored = []
        for j, (c, d) in vectors.items():
            with np.errstate(all="ignore"):
                cosine = np.float64(a * c + b * d) / (np.sqrt(np.float64(a * a + b * b)) * np.sqrt(np.float64(c * c + d * d)))
            if i != j and np.isfinite(cosine):
                scored.append((-cosine, j))
        expected += [(i, j, -s, rank) for rank, (s, j) in enumerate(sorted(scored)[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_the_best_partners_leave_a_group(spark):
    vectors = spark.range(3000).select("id", F.array(F.cos("id"), F.sin("id")).alias("features"))
    assert nearest.nearest_by_cosine(vectors, 2, 10).count() == 30_000
