"""The line index after changes that repeat or never applied, and the job against plain Python."""

import hashlib

import pytest

from factorflow.llm import jobs, language_id
from factorflow.llm.line_dedup import LineIndex
from tests.conftest import data_root

SPACES, LOWER = " \t\n\x0b\x0c\r", str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def three(spark):
    texts = ((1, "a line that two share"), (2, "a line that two share\nanother long line"), (None, "another long line"))
    return [spark.createDataFrame([row], "doc_id long, text string") for row in texts]


def dropped(index, docs):
    return [r.n_dropped for r in index.clean(docs).collect()]


def test_adding_a_document_twice_counts_once(spark, three):
    one, two, _ = three
    index = LineIndex(spark)
    for docs in (one, one, two):
        index.add(docs)
    assert dropped(index, two) == [1]
    index.remove(one)
    assert dropped(index, two) == [0]


def test_removing_an_unknown_document_changes_nothing(spark, three):
    one, two, last = three
    index = LineIndex(spark)
    index.remove(one)
    index.add(two)
    index.remove(last)
    index.add(one)
    index.add(last)
    assert dropped(index, two) == [1] and dropped(index, last) == [1]


def test_a_saved_index_goes_on(spark, three, tmp_dir):
    one, two, last = three
    index = LineIndex(spark)
    index.add(two.limit(0))
    index.add(one)
    index.save(f"{tmp_dir}/index")
    again = LineIndex.load(spark, f"{tmp_dir}/index")
    assert len(again.filters) == 2
    again.add(two)
    again.add(last)
    assert dropped(again, two) == [1] and dropped(again, last) == [1]
    again.remove(one)
    assert dropped(again, two) == [0]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_equals_plain_python(spark, tables):
    folder = f"{data_root()}/{tables}"
    docs = sorted((r.doc_id, (r.text or "").split("\n")) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = {}
    for doc_id, lines in docs:
        for line in set(map(key, lines)):
            holders.setdefault(line, []).append(doc_id)
    want = []
    for doc_id, lines in docs:
        kept = [line for line in lines if len(key(line)) < 10 or holders[key(line)][0] == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, jobs.drop_repeated_lines(spark, folder).collect())) == want


def test_number_signs_are_no_letters(spark):
    rows = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 3, "text string, lang string")
    model = language_id.train(rows, least=1)
    assert [model.predict(text) for text in ("½ ²", "①②", "Ⅷ", "12", "")] == [("und", 0.0)] * 5
    assert model.predict("½ the Ⅷ cat²")[0] == "en"
