"""Finding benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import written

SHINGLE = 5
BROADCAST_ROWS = 500_000
"""Tables of one or two hashes up to this many rows (about 20 MB) are sent to every executor."""


def each_shingle(text: str, make) -> Column:
    """``make`` applied to the five words of every run of a text; an empty array if there are fewer.

    Words are runs of letters and digits in lower case. They are passed on as a lambda
    variable, so that no optimizer rule copies the splitting into the loop over the runs.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(found: Column) -> Column:
        starts = F.when(F.size(found) >= SHINGLE, F.sequence(F.lit(1), F.size(found) - (SHINGLE - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: make(*[F.get(found, i + (n - 1)) for n in range(SHINGLE)]))

    return F.transform(F.array(words), runs)[0]


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _size_class(column: str) -> Column:
    return F.floor(F.log2(F.col(column))).cast("int")


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """MinHash values to search for, by item: (item, hash).

    Items are partitioned by their number of shingles, each partition spanning a
    factor of two. A document that holds the share ``threshold`` of an item lacks so
    few of its shingles that it cannot miss all of the item's smallest hash values, if
    enough are kept. The largest item of a partition sets that number for the whole
    partition, so no match is lost.
    """
    largest = F.pow(F.lit(2), _size_class("n_shingles") + 1) - 1
    keep = (largest - F.ceil(largest * threshold - 1e-9) + 1).cast("int")
    smallest = F.slice(F.array_sort(F.array_distinct("hashes")), F.lit(1), keep)
    return items.select("item", F.explode(smallest).alias("hash"))


def _sent_if_small(hashes: DataFrame) -> DataFrame:
    """A written table of hashes, broadcast if it is short; otherwise joins shuffle it."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_ROWS else hashes


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns (doc_id, item_id, doc_key, n_shared, n_shingles): an item belongs to a
    document if at least ``threshold`` of its distinct five-word shingles occur there,
    however long the document is. The MinHash sketches find candidates; each is then
    verified on the shingles themselves. ``doc_key`` hashes the id and the text.

    Null or empty texts and items of fewer than five words match nothing. Repeated
    documents or items give one pair. Other columns are ignored.
    """
    sets = items.select(F.col(item_id).alias("item_id"), F.array_distinct(each_shingle(text, _joined)).alias("shingles"),
                        each_shingle(text, F.xxhash64).alias("hashes"))
    sets = sets.where(F.size("shingles") > 0).dropDuplicates(["item_id", "shingles"])
    sets = written(sets.select("item_id", "shingles", "hashes", F.size("shingles").alias("n_shingles"), F.xxhash64("item_id", "shingles").alias("item")), "items")
    wanted = _sent_if_small(written(sketches(sets, threshold), "item-sketches"))

    hashed = docs.select(F.xxhash64(doc_id, text).alias("doc_key"), F.explode(each_shingle(text, F.xxhash64)).alias("hash"))
    candidates = written(hashed.join(wanted, "hash").select("doc_key", "item").distinct(), "leak-candidates")

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(text).alias("text"))
    # Only texts with a candidate are moved to meet the items.
    texts = texts.join(_sent_if_small(candidates.select("doc_key")), "doc_key", "left_semi")
    shared = F.size(F.array_intersect("shingles", each_shingle("text", _joined)))
    # The count is an aggregate, so that the filter on it does not split the text once more.
    return (candidates.join(sets.drop("hashes"), "item").join(texts, "doc_key").groupBy("doc_id", "item_id", "doc_key", "n_shingles").agg(F.max(shared).alias("n_shared"))
            .where(F.col("n_shared") >= F.col("n_shingles") * threshold - 1e-9))


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        item_id: str = "item_id", threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = written(find_items(docs, items, doc_id, text, item_id, threshold).select("doc_key").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs[doc_id], docs[text]) == found["doc_key"], "left_anti")
