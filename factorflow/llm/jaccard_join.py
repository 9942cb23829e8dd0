"""Similarity join of texts on the Jaccard similarity of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import written

SHINGLE = 5
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
STEP = 25
"""MinHash values compared between two looks at the posterior."""
TILE = 512
_FACTORS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = max(1, len(words) - SHINGLE + 1)
    runs = np.full(n, len(words) if n == 1 else SHINGLE, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        runs += hashes[i:i + n] * _PLACES[i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * _PLACES[0])


def min_hashes(runs: np.ndarray) -> np.ndarray:
    best = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    for first in range(0, len(runs), 20_000):
        np.minimum(best, (runs[first:first + 20_000] * _FACTORS[:, None]).min(axis=1), out=best)
    return (best >> np.uint64(16)).astype(np.uint64)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per group of five MinHash values; texts that share one are candidates."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _PLACES[0]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair alive.

    With a flat prior, the posterior probability that the similarity reaches the
    threshold after m matches in n values is that of at most m successes in n + 1 trials.
    """
    table = {}
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        table[n] = m
    return table


def linked(rows: pd.DataFrame, threshold: float, least: dict[int, int]) -> pd.DataFrame:
    """The links inside one tile: per text its number of linked documents and the first text of its group."""
    signatures = np.stack([np.frombuffer(x, dtype=np.uint64) for x in rows["signature"]])
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
    sizes, copies = np.array([len(x) for x in sets]), rows["copies"].to_numpy()
    own, band, block = [set(x) for x in rows["bands"]], rows["band"].iloc[0], rows["block"].to_numpy()
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    root, links = list(range(len(rows))), np.zeros(len(rows), dtype=np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(rows) - 1):
        others = np.arange(i + 1, len(rows))
        if across:
            others = others[block[others] != block[i]]
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), dtype=np.int64)
        for n, least_n in least.items():
            if not len(others):
                break
            matches += (signatures[others, n - STEP:n] == signatures[i, n - STEP:n]).sum(axis=1)
            others, matches = others[matches >= least_n], matches[matches >= least_n]
        for j in others.tolist():
            if min(own[i] & own[j]) != band:
                continue  # another tile counts this pair
            shared = np.isin(sets[i], sets[j], assume_unique=True).sum() if len(sets[i]) < 16 else _common(sets[i], sets[j])
            if shared >= threshold * (sizes[i] + sizes[j] - shared) - 1e-9:
                links[i] += copies[j]
                links[j] += copies[i]
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    hit = np.flatnonzero(links)
    keys = rows["text_key"].to_numpy()
    return pd.DataFrame({"text_key": keys[hit], "root": keys[[top(i) for i in hit.tolist()]] if len(hit) else keys[:0], "links": links[hit]})


def _common(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of (a, b) edges; the root is the smallest node of a connected group.

    Each round hangs larger neighbours, then smaller ones, below the smallest
    neighbour of a node, until every group is a star.
    """
    edges, before = written(edges.where("a != b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = state
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        hung = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(hung.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "edges")


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                   tolerance: float = 1e-5) -> DataFrame:
    """The class and number of links of every document: (doc_id, text_key, class_id, n_links).

    Two documents are linked if at least ``threshold`` of the distinct five-word shingles
    of both are common to both (words split at white space, case ignored). A class is a
    connected group of links; its id is the smallest doc_id in it. ``n_links`` counts all
    linked documents, copies included.

    Equal texts are joined once. Texts that share a band of MinHash values meet in tiles of
    bounded size. There, pairs are compared a few MinHash values at a time and dropped once
    the posterior probability of reaching the threshold is below ``tolerance``; the rest are
    verified on all their shingles. Tiles return links per text, never lists of pairs.

    A text of one to four words is one shingle. Null and blank texts link to nothing and
    keep their own id as class. Repeated rows count as copies. Other columns are ignored.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "bands": [bands(min_hashes(x)) if len(x) else np.zeros(0, dtype=np.int64) for x in found]})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            yield batch.drop(columns="text").assign(signature=[min_hashes(x).tobytes() for x in found], shingles=[x.tobytes() for x in found])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"), F.col(text).alias("text"))
    prints = written(rows.mapInPandas(sketch, "doc_id long, text_key binary, bands array<long>"), "bands")
    texts = prints.where(F.size("bands") > 0).groupBy("text_key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = written(texts, "texts")

    in_bands = texts.select("text_key", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("members")).where("n > 1")
    # Bands that hold the same texts are one group.
    shared = shared.groupBy("n", "members").agg(F.min("band").alias("band"))
    members = written(in_bands.join(shared.select("band", "n"), "band"), "band-members")
    own = members.groupBy("text_key").agg(F.collect_list("band").alias("bands"))

    wanted = own.join(texts.select("text_key", "first", "copies"), "text_key")
    found = rows.join(wanted, (rows["text_key"] == wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["first"])).select(
        wanted["text_key"], "copies", "bands", "text")
    sets = found.mapInPandas(fill, "text_key binary, copies long, bands array<long>, signature binary, shingles binary")
    sets = written(sets.dropDuplicates(["text_key"]), "shingle-sets")

    blocks = F.expr(f"cast((n - 1) div {TILE} + 1 as int)")
    placed = members.select("text_key", "band", F.pmod(F.xxhash64("text_key"), blocks).cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select("text_key", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    least = least_matches(threshold, tolerance)
    links = placed.join(sets, "text_key").groupBy("band", "low", "high").applyInPandas(
        lambda tile: linked(tile, threshold, least), "text_key binary, root binary, links long")
    links = written(links, "links")

    roots = components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    grouped = (texts.select("text_key", "first", "copies").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
               .withColumn("root", F.coalesce("root", "text_key")))
    classes = grouped.groupBy("root").agg(F.min("first").alias("class_id"))
    counts = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    known = grouped.join(classes, "root").join(counts, "text_key", "left").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return prints.select("doc_id", "text_key").join(known, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """The document with the smallest id of each class, with all its columns.

    Documents without words are classes of their own. Rows without an id are kept.
    """
    drop = written(link_documents(docs, doc_id, text, threshold).where("doc_id != class_id").select("doc_id").distinct(), "near-copies")
    return docs.join(drop, docs[doc_id] == drop["doc_id"], "left_anti")
