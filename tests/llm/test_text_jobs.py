"""Jobs on tables that the tests build, against plain Python. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from factorflow.llm import decontamination, jobs, warc


def made_up(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(rng.randint(3, 8))) for _ in range(n_words))


def test_repeated_passages_equal_a_window_count(spark, tmp_dir):
    """All columns of the job; passages of just under, at and over 400 bytes, loops, odd bytes and copies."""
    passage = made_up(90, 1)
    texts = [made_up(30, 2) + passage[:399] + made_up(30, 3), passage[:399] + "é", made_up(20, 4) + passage[20:430], "#" + passage[20:430] + made_up(9, 5),
             "ab" * 300, "x" * 401, "x" * 399, "#" + "x" * 400 + "b", None, "", made_up(80, 6), made_up(80, 6), "é" * 150 + passage[:300], "é" * 150 + passage[:300] + "end"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.remove_repeated_passages(spark, tmp_dir).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()}

    bodies, times = [(t or "").encode() for t in texts], {}
    for body in bodies:
        for at in range(len(body) - 399):
            times[body[at:at + 400]] = times.get(body[at:at + 400], 0) + 1
    for doc_id, body in enumerate(bodies):
        gone = bytearray(len(body))
        for at in range(len(body) - 399):
            if times[body[at:at + 400]] > 1:
                gone[at:at + 400] = b"\1" * 400
        kept = bytes(b for b, out in zip(body, gone) if not out)
        assert found[doc_id] == (len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_leaks_equal_a_comparison_with_every_item(spark, monkeypatch, broadcast_rows):
    """Items of several sizes, of which documents hold a part of about 0.8."""
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    items = [(i, made_up(rng.randint(5, 60), 100 + i)) for i in range(40)] + [(40, None), (41, "four words are few"), (1, made_up(9, 3))]
    docs = []
    for doc_id in range(120):
        words = (items[rng.randrange(40)][1]).split()
        words = words[:max(5, round(len(words) * rng.uniform(0.7, 1)))]
        docs.append((doc_id, f"{made_up(rng.choice([0, 50, 900]), doc_id)} {' '.join(words).upper()}, {made_up(30, doc_id + 500)}"))
    docs += [(120, None), (121, ""), docs[0]]

    def runs(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    expected = {(d, i, len(runs(t) & runs(x)), len(runs(x))) for d, t in docs for i, x in items if runs(x) and len(runs(t) & runs(x)) >= 0.8 * len(runs(x)) - 1e-9}
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "item_id", "n_shared", "n_shingles").collect()) == sorted(expected)
    assert 20 < len(expected) < 120


def test_a_payload_of_most_pages_is_written_by_many_tasks(spark, tmp_dir):
    """Without broadcasts, pages with one payload would otherwise meet in one task."""
    body = "a page that most addresses return " * 9
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a/"), "id").alias("url"),
                                     F.when(F.col("id") % 5 > 0, body).otherwise(F.concat(F.lit(body), "id")).alias("html"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        files = warc.write_archives(pages, f"{tmp_dir}/archives")
        lengths = [r.length for r in files.collect()]
        kinds = {r.record_type: r["count"] for r in warc.read_archives(files).groupBy("record_type").count().collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(lengths) < 0.3 * sum(lengths)
    assert kinds == {"response": 401, "revisit": 1599}
