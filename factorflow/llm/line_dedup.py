"""Reversible line deduplication: reference counts of lines behind sharded cuckoo filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.common import unpacked, written

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = str.maketrans(UPPER, LOWER)
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes that may say yes by mistake, but never no, and that can forget.

    Each hash has two possible buckets of four 16-bit fingerprints. A full bucket
    pushes one of its fingerprints on to that one's other bucket.
    """

    def __init__(self, capacity: int = 0, table: bytes | None = None):
        if table is None:
            self.table = np.zeros((1 << max(2, int(capacity * 1.3 / SLOTS)).bit_length(), SLOTS), dtype=np.uint16)
        else:
            self.table = np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).copy()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        prints = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((prints * 0x5BD1E995) & (len(self.table) - 1))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        table = self.table.tolist()
        for mark, first, second in zip(*(x.tolist() for x in self._places(hashes))):
            bucket = first if 0 in table[first] else second
            for turn in range(2000):
                slots = table[bucket]
                if 0 in slots:
                    slots[slots.index(0)] = mark
                    break
                mark, slots[turn % SLOTS] = slots[turn % SLOTS], mark
                bucket = self._other(bucket, mark)
            else:
                raise OverflowError("the cuckoo filter is full")
        self.table = np.array(table, dtype=np.uint16)

    def remove(self, hashes: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(hashes))):
            for bucket in (first, second):
                at = np.flatnonzero(self.table[bucket] == mark)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without ASCII spaces at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


REFERENCES = "key binary, doc_id long, change int, batch int"
FILTERS = "batch int, n_shards int, shard int, table binary"


def still_held(references: DataFrame) -> DataFrame:
    """(key, doc_id) of the references that no later removal took back."""
    return references.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def with_or_without(held: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """The references of ``held`` that ``others`` has too (left_semi) or lacks (left_anti); null ids are equal."""
    others = others.select(F.col("key").alias("other_key"), F.col("doc_id").alias("other_id"))
    return held.join(others, (F.col("key") == F.col("other_key")) & F.col("doc_id").eqNullSafe(F.col("other_id")), how)


class LineIndex:
    """Which documents hold which lines, for lines that documents come and go with.

    ``references`` is the exact table: one row per line key, document and change, with
    +1 for an added and -1 for a removed document. Each added batch has its own set of
    cuckoo filters, one for each shard of its keys, and ``batch`` is the place of that set
    in ``filters`` (null for a removed document). A key of a new batch that no filter knows
    and that one document of the batch holds cannot be a repeat, so only the remaining
    keys, ``suspects``, are ever counted in the exact table. Removing a document takes
    its references back; keys that nobody holds any more leave the filters they were put
    into, and no others, where they could erase the fingerprint of another key.

    Null or repeated ids are one document each, the null id last. Keys shorter than
    ``min_chars`` are never repeats. Adding nothing, or a table without rows, changes nothing,
    and neither does adding a line that its document has already or removing one that it has not.
    """

    def __init__(self, spark: SparkSession, min_chars: int = 10, shard_keys: int = 500_000):
        self.spark, self.min_chars, self.shard_keys = spark, min_chars, shard_keys
        self.references = spark.createDataFrame([], REFERENCES)
        self.suspects = spark.createDataFrame([], "key binary")
        self.filters: list[tuple[int, DataFrame]] = []

    def held_by(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """(key, doc_id) of every line that counts."""
        lines = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.explode(lines_of(text)).alias("line"))
        keys = lines.select("doc_id", line_key(F.col("line")).alias("line")).where(F.length("line") >= self.min_chars)
        return keys.select(F.unhex(F.md5("line")).alias("key"), "doc_id").distinct()

    def _known(self, keys: DataFrame) -> DataFrame:
        """The keys that some filter may hold."""
        found = None
        for n_shards, filters in self.filters:
            def look(key, rows: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
                if rows.empty or tables.empty:
                    return rows[["key"]][:0]
                return rows.loc[CuckooFilter(table=tables["table"][0]).holds(rows["hash"].to_numpy()), ["key"]]

            hits = (_sharded(keys, n_shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(look, "key binary"))
            found = hits if found is None else found.unionByName(hits)
        return found if found is not None else self.suspects.limit(0)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        self.add_held(written(self.held_by(docs, doc_id, text), "line-references"))

    def add_held(self, held: DataFrame) -> None:
        """Add a batch of documents by the rows that ``held_by`` gives for them, read from a written table."""
        known = self.suspects.limit(0)
        if self.filters:
            # Only keys that some filter knows can be new to the index and held by it at once.
            known = written(self._known(held.select("key").distinct()).distinct(), "line-known")
            held = written(with_or_without(held, still_held(self.references.join(known, "key", "left_semi")), "left_anti"), "line-references")
        counts = written(held.groupBy("key").agg(F.count("*").alias("n")), "line-counts")
        n_shards = counts.count() // self.shard_keys + 1

        def build(rows: pd.DataFrame) -> pd.DataFrame:
            table = CuckooFilter(len(rows))
            table.insert(rows["hash"].to_numpy())
            return pd.DataFrame({"shard": rows["shard"][:1], "table": [table.table.tobytes()]})

        repeated = counts.where("n > 1").select("key").unionByName(known).unionByName(self.suspects)
        self.suspects = written(repeated.distinct(), "line-suspects")
        filters = _sharded(counts.select("key"), n_shards).groupBy("shard").applyInPandas(build, "shard int, table binary")
        self.references = self.references.unionByName(held.withColumns({"change": F.lit(1), "batch": F.lit(len(self.filters))}))
        self.filters = [*self.filters, (n_shards, written(filters, "line-filters"))]

    def remove(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        held = self.held_by(docs, doc_id, text)
        held = written(with_or_without(held, still_held(self.references.join(held.select("key"), "key", "left_semi")), "left_semi"), "line-references")
        self.references = self.references.unionByName(held.withColumns({"change": F.lit(-1), "batch": F.lit(None).cast("int")}))
        touched = self.references.join(held.select("key").distinct(), "key", "left_semi")
        gone = touched.groupBy("key").agg(F.sum("change").alias("n"), F.collect_set("batch").alias("batches")).where("n = 0")
        gone = written(gone.select("key", "batches"), "line-gone")
        # A key that comes back later is only in the filters of its new batches.
        self.references = self.references.join(gone.select("key"), "key", "left_anti")

        def forget(key, rows: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
            if tables.empty or rows.empty:
                return tables
            table = CuckooFilter(table=tables["table"][0])
            table.remove(rows["hash"].to_numpy())
            return tables.assign(table=[table.table.tobytes()])

        kept = []
        for batch, (n_shards, filters) in enumerate(self.filters):
            rest = _sharded(gone.where(F.array_contains("batches", batch)), n_shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
                forget, "shard int, table binary")
            kept.append((n_shards, written(rest, "line-filters")))
        self.filters = kept

    def save(self, folder: str) -> None:
        """Write the index to a new folder, for a later run to go on with."""
        self.references.write.parquet(f"{folder}/references")
        self.suspects.write.parquet(f"{folder}/suspects")
        sets = [self.spark.createDataFrame([(batch, n_shards, None, None)], FILTERS).unionByName(
            filters.select(F.lit(batch).alias("batch"), F.lit(n_shards).alias("n_shards"), "shard", "table")) for batch, (n_shards, filters) in enumerate(self.filters)]
        reduce(DataFrame.unionByName, sets, self.spark.createDataFrame([], FILTERS)).write.parquet(f"{folder}/filters")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, min_chars: int = 10, shard_keys: int = 500_000) -> LineIndex:
        index = cls(spark, min_chars, shard_keys)
        index.references, index.suspects = (spark.read.parquet(f"{folder}/{name}") for name in ("references", "suspects"))
        filters = spark.read.schema(FILTERS).parquet(f"{folder}/filters")
        # One row without a shard stands for each added batch.
        sets = filters.where("shard is null").orderBy("batch").collect()
        index.filters = [(row.n_shards, filters.where((F.col("batch") == row.batch) & F.col("shard").isNotNull()).select("shard", "table")) for row in sets]
        return index

    def repeats(self) -> DataFrame:
        """(key, doc_id) for each document but the first that holds a line of several documents."""
        counted = self.references.join(self.suspects, "key", "left_semi")
        held = counted.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
        shared = held.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
        return held.join(shared.select("key", "first"), "key").where(~F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "doc_id")

    def clean(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """The documents with repeated lines taken out of their text, and ``n_lines`` and ``n_dropped``.

        A line that several indexed documents hold stays in the one with the smallest
        id. Other lines stay in order. A null text is one empty line and becomes empty.
        """
        drops = self.repeats().groupBy("doc_id").agg(F.collect_list("key").alias("drops")).withColumnRenamed("doc_id", "holder")

        @F.pandas_udf("kept string, n_dropped long")
        def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for texts, keys in batches:
                yield pd.DataFrame([without(t, k) for t, k in zip(texts, keys)], columns=["kept", "n_dropped"])

        rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("holder_id"), F.col(text).alias("whole"))
        rows = rows.join(drops, F.col("holder_id").eqNullSafe(F.col("holder")), "left")
        done = rows.select("row", F.size(lines_of("whole")).cast("long").alias("n_lines"),
                           cut(F.coalesce("whole", F.lit("")), "drops").alias("cut"))
        return unpacked(done.select("row", F.col("cut.kept").alias(text), "n_lines", "cut.n_dropped"), docs.columns, [text, "n_lines", "n_dropped"])


def _sharded(keys: DataFrame, n_shards: int) -> DataFrame:
    hashed = keys.select("key", F.xxhash64("key").alias("hash"))
    return hashed.select("key", "hash", F.pmod(F.shiftright("hash", 20), F.lit(n_shards)).cast("int").alias("shard"))


def without(text: str, keys: np.ndarray | None) -> tuple[str, int]:
    """The text without the lines that have one of the keys (MD5 digests), and how many those are."""
    if keys is None:
        return text, 0
    drops, lines = set(map(bytes, keys)), text.split("\n")
    kept = [x for x in lines if hashlib.md5(x.strip(SPACES).translate(TO_LOWER).encode()).digest() not in drops]
    return "\n".join(kept), len(lines) - len(kept)
