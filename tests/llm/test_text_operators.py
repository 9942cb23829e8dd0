"""Small hand-built rows for every text operator, checked against plain Python."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorflow.llm import decontamination, jaccard_join, language_id, line_dedup, mixture, quality, sharding, substring_dedup, url_filter, warc
from factorflow.llm.line_dedup import CuckooFilter, LineIndex

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"


def made_up(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(rng.randint(3, 8))) for _ in range(n_words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with nulls, empty and long texts, repeated rows and columns with clashing names."""
    long = made_up(3000, 1)
    rows = [(i, made_up(60 + i, i), "en" if i % 3 else "xx", f"s{i % 3}", "old", "old") for i in range(40)]
    rows += [(40, None, None, None, None, None), (41, "", "en", "s0", None, None), (42, long, "en", "s1", None, None),
             (43, long.replace(long.split()[1500], "other"), "en", "s1", None, None), (44, rows[3][1], "en", "s2", None, None),
             (45, " \n\t", "en", None, None, None), (46, "12 34 !", "en", "s0", None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_hold_each_source_evenly(docs):
    rows = sharding.shard(docs, 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == docs.count() and all(x == list(range(len(x))) for x in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    for source in ("s0", "s1", "s2", None):
        held = [sum(r.source == source for r in rows if r.shard == s) for s in range(4)]
        assert max(held) - min(held) <= 2
    assert sharding.shard(docs.limit(0), 4).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mixture.mix(docs, block_words=16).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixture.draw(docs).columns == docs.columns
    assert mixture.mix(docs.limit(0)).count() == 0


def test_archives_round_trip_in_any_split(spark, tmp_dir):
    body = "<p>" + "long enough to be stored once " * 5 + "</p>"
    pages = spark.createDataFrame([(3, "http://a/ b", body), (1, "http://b", body), (2, None, "short"), (5, "http://c", "short"),
                                   (4, "http://d", None), (6, "http://e", "é" * 90_000)], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"{tmp_dir}/archives")
    for split in (97, 64_000_000):
        rows = {r.record_id: r for r in warc.read_archives(files, split).collect()}
        assert len(rows) == 6 and rows["urn:page:3"].refers_to == "urn:page:1" and rows["urn:page:3"].record_type == "revisit"
        assert bytes(rows["urn:page:1"].payload).decode() == body and rows["urn:page:3"].payload_bytes == len(body)
        assert bytes(rows["urn:page:6"].payload).decode() == "é" * 90_000 and rows["urn:page:4"].payload_bytes == 0
        assert all(r.payload_digest == hashlib.sha256(bytes(r.payload)).hexdigest() for r in rows.values() if r.payload is not None)


def _runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_all_pairs(spark):
    """Made-up copies with more and more words changed, against every pair."""
    base, rng = made_up(120, 7).split(), random.Random(3)
    texts = []
    for changes in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8] * 3:
        words = list(base)
        for at in rng.sample(range(120), changes):
            words[at] = made_up(1, rng.random())
        texts.append(" ".join(words))
    texts += [None, "", "two words", "Two  words", made_up(50, 9)]
    rows = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets, links, root = [_runs(t) for t in texts], [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (root[i], links[i]) for i in range(len(texts))}


def test_benchmark_items_are_found_in_long_texts(spark, docs):
    words = made_up(3000, 1).split()
    items = spark.createDataFrame([(1, " ".join(words[2000:2020]).upper()), (2, made_up(20, 77)), (3, "too short"), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(42, 1), (43, 1)}
    assert decontamination.remove_contaminated(docs, items).count() == docs.count() - 2


def test_language_of_unseen_words(spark):
    """Made-up languages that differ in their letters."""
    rows = [(made_up(30, i), "a") for i in range(30)] + [(made_up(30, i).translate(str.maketrans("aeioubdk", "äéïöüwxz")), "b") for i in range(30)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict(made_up(10, 99))[0] == "a" and model.predict("wäxé zïwü")[0] == "b"
    tests = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r) for r in language_id.identify(tests, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    unlabelled = language_id.train(spark.createDataFrame([("some text", None)], "text string, lang string"))
    assert unlabelled.languages == [] and unlabelled.predict("some text") == ("und", 0.0)


def test_a_rare_language_is_learned(spark):
    """Made-up languages, one with a few texts among thousands of another."""
    other = str.maketrans("aeioubdk", "äéïöüwxz")
    rows = [(made_up(20, i), "a") for i in range(3000)] + [(made_up(20, i).translate(other), "b") for i in range(5)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), per_language=100)
    assert model.languages == ["a", "b"]
    assert {model.predict(made_up(20, i))[0] for i in range(5000, 5050)} == {"a"}
    assert {model.predict(made_up(20, i).translate(other))[0] for i in range(5000, 5050)} == {"b"}


def test_cuckoo_filter_never_forgets_what_it_holds():
    hashes = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    table = CuckooFilter(5000)
    table.insert(hashes)
    assert table.holds(hashes).all() and table.holds(hashes + 1).mean() < 0.01
    table.remove(hashes[:2500])
    assert table.holds(hashes[2500:]).all() and table.holds(hashes[:2500]).mean() < 0.01


def test_line_dedup_is_reversible(spark):
    first = spark.createDataFrame([(1, "A shared line here\nonly in one"), (2, None)], "doc_id long, text string")
    second = spark.createDataFrame([(3, "  a SHARED line here \nshort\nlast line of three"), (4, "short")], "doc_id long, text string")
    index = LineIndex(spark)
    index.add(first)
    index.add(second)
    assert {r.doc_id: (r.text, r.n_dropped) for r in index.clean(second).collect()} == {3: ("short\nlast line of three", 1), 4: ("short", 0)}
    index.remove(first)
    assert {r.n_dropped for r in index.clean(second).collect()} == {0}


def test_removed_lines_leave_other_filters_alone(spark, monkeypatch):
    """Every key gets the same place in the filters, so each one looks like all others."""
    monkeypatch.setattr(line_dedup, "_sharded", lambda keys, n_shards: keys.select("key", F.lit(7).cast("long").alias("hash"), F.lit(0).alias("shard")))
    one, two, three = (spark.createDataFrame([row], "doc_id long, text string") for row in (
        (1, "a line that stays"), (2, "a line that goes"), (3, "a line that stays")))
    index = LineIndex(spark)
    index.add(one)
    index.add(two)
    index.remove(two)
    index.add(three)
    assert [r.n_dropped for r in index.clean(three).collect()] == [1]
    index.remove(three)
    index.remove(one)
    index.add(two)
    index.add(one)
    index.remove(two)
    index.add(three)
    assert [r.n_dropped for r in index.clean(three).collect()] == [1]


def test_quality_statistics_and_bands(docs):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert rows[40].base_failed and rows[40].n_words == 0 and not rows[41].kept and rows[20].kept
    assert quality.text_statistics("a b c a b c\n\nx |\nx |") == (10, 10, 2, 1, 6)


def test_a_short_text_has_a_model_beside_a_large_language(spark):
    """Made-up text of random characters, so that nearly all of its 4.2 million n-grams differ."""
    large = spark.range(42).select(F.col("id").alias("doc_id"), F.lit("large").alias("lang"), F.concat_ws("", F.transform(
        F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.decode(F.unhex(F.hex(0x4E00 + F.pmod(F.xxhash64("id", i), F.lit(20_000)))), "UTF-16BE"))).alias("text"))
    small = spark.createDataFrame([(42, "small", "word")], "doc_id long, lang string, text string")
    models = quality.train(large.unionByName(small))
    assert set(models) == {"large", "small"} and len(models["small"].levels[-1][0]) == 4
    assert len(models["large"].levels[-1][0]) > 4_000_000


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://www.EXAMPLE.com/english?q",), ("http://example.com/fr",), ("http://com",), ("x",), (None,)], "url string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, n_blocks=1, default="none").collect()}
    assert found == {"http://www.EXAMPLE.com/english?q": ("example.com/en", "block"), "http://example.com/fr": ("com/", "allow"),
                     "http://com": (None, "none"), "x": (None, "none"), None: (None, "none")}


def test_repeated_bytes_equal_a_plain_count(spark):
    """Made-up texts with shared passages and loops, against every window."""
    shared = made_up(12, 5)
    texts = [made_up(20, 1) + shared + made_up(5, 2), shared + made_up(9, 3), "ab" * 60, "xyz", None, made_up(9, 4), made_up(9, 4), shared[5:60] + "é" * 30]
    got = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=40)
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in got.collect()}
    bodies = [(t or "").encode() for t in texts]
    windows = [b[i:i + 40] for b in bodies for i in range(len(b) - 39)]
    for i, b in enumerate(bodies):
        inside = {k for s in range(len(b) - 39) if windows.count(b[s:s + 40]) > 1 for k in range(s, s + 40)}
        assert got[i] == (bytes(x for k, x in enumerate(b) if k not in inside), len(inside))
