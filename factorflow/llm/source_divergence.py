"""How far the sources of each language differ from each other in their words.

Terms are runs of letters, counted inside each task by number, not as text: a short term is packed into
one or two 64-bit words, radix-sorted and counted in runs; long terms are sorted as bytes, apart by length.
Spark adds up the counts, keeps the terms that enough documents of a language hold, and compares
the smoothed shares of these terms between sources, all in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorflow.llm.common import written

GROUP_CHARACTERS = 1 << 23
COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"
SUM_SCHEMA = "lang string, a int, b int, value long"


def audit(docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language, and by which terms.

    Part ``pair`` lists every other source of the language with the distance to it, farthest first. Part ``term``
    lists the ``top`` terms that the source uses most above the language as a whole. Only terms in at least
    ``min_docs`` documents of the language count. The distance is the sum over terms of (p - q)^2 / (p + q) of the
    smoothed shares p and q in billionths, each rounded down.

    Nulls count as empty text. Every row is a document, repeated ones too. Sources without terms are listed, with
    the shares of an empty text, and a language without kept terms has distances of 0. Other columns are not read.
    """
    rows = docs.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    # Read back from files, these small tables have a known size, and Spark broadcasts them only if it is small.
    groups = written(rows.select("lang", "source").distinct().withColumn("place", place), "sources")
    counts = rows.mapInArrow(count_terms, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One entry per source that has the term.
    terms = counts.join(groups, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("place", "n")).alias("found"))
    kept = written(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")

    totals = kept.select("lang", F.explode("found").alias("one")).groupBy("lang", F.col("one.place").alias("place")).agg(F.sum("one.n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("lang_total"))
    members = F.sort_array(F.collect_list(F.struct("place", "source", F.coalesce("total", F.lit(0)).alias("total"))))
    langs = written(groups.join(totals, ["lang", "place"], "left").groupBy("lang").agg(members.alias("members")).join(sizes, "lang", "left")
                    .select("lang", "n_terms", "lang_total", F.col("members.source").alias("sources"), F.col("members.total").alias("totals")), "languages")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, langs).withColumn("rank", F.row_number().over(best))
    leading = leading_terms(kept, langs).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return pairs.unionByName(leading).select("lang", "source", "part", "item", "value", "rank")


def source_distances(kept: DataFrame, langs: DataFrame) -> DataFrame:
    found = kept.select("lang", F.col("found.place").alias("places"), F.col("found.n").alias("counts"))
    sums = found.join(langs.select("lang", "n_terms", "totals"), "lang").mapInArrow(sum_distances, SUM_SCHEMA)
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("i", "source"))
             .select("lang", "source", "i", F.posexplode("sources").alias("j", "item")).where("i != j")
             .withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}))
    return pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def leading_terms(kept: DataFrame, langs: DataFrame) -> DataFrame:
    rows = kept.join(langs, "lang").select("*", F.explode("found").alias("one"))
    p = share(F.col("one.n"), F.get("totals", F.col("one.place")), F.col("n_terms"))
    shares = rows.select("lang", F.get("sources", F.col("one.place")).alias("source"), F.col("term").alias("item"), p.alias("p"),
                         share(F.col("n"), F.col("lang_total"), F.col("n_terms")).alias("q"))
    gap = F.col("p") - F.col("q")
    return shares.where(gap > 0).select("lang", "source", F.lit("term").alias("part"), "item", div(gap * gap, F.col("p") + F.col("q")).alias("value"))


def div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(10^9 * (n + 2) / (total + 2 * n_terms)) by long division, so that large counts do not overflow."""
    whole, rest, value = total + 2 * n_terms, n + 2, F.lit(0)
    for _ in range(3):
        value = value * 1000 + div(rest * 1000, whole)
        rest = rest * 1000 % whole
    return value + 1


def shares(n: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """The same for arrays."""
    whole, rest, value = total + 2 * n_terms, n + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        value = value * 1000 + digits
    return value + 1


def sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the distances of all pairs of sources over the terms of this task: one matrix per language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == code))
            totals = rows.column("totals")[0].values.to_numpy()
            counts = np.zeros((rows.num_rows, len(totals)), dtype=np.int64)
            places = rows.column("places")
            counts[np.repeat(np.arange(rows.num_rows), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = rows.column("counts").flatten().to_numpy()
            p = shares(counts, totals, rows.column("n_terms")[0].as_py())
            known = sums.setdefault(lang, np.zeros((len(totals), len(totals)), dtype=np.int64))
            for a in range(len(totals) - 1):
                gap = p[:, a + 1:] - p[:, a:a + 1]
                known[a, a + 1:] += (gap * gap // (p[:, a + 1:] + p[:, a:a + 1])).sum(axis=0)
    for lang, known in sums.items():
        a, b = np.triu_indices(len(known), 1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(known[a, b])],
                                         ["lang", "a", "b", "value"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed over some texts at a time."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + GROUP_CHARACTERS)))
            part = batch.slice(first, last - first)
            first = last
            keys = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            groups = dense_codes(part.column("lang"), part.column("source"))
            for terms, group, n, docs in runs_by_length(part.column("text"), groups):
                one = np.zeros(groups.max() + 1, dtype=np.int64)
                one[groups] = np.arange(len(groups))
                lang, source = keys.take(pa.array(one[group])).flatten()
                yield pa.RecordBatch.from_arrays([lang, source, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n), pa.array(docs)],
                                                 ["lang", "source", "term", "n", "docs"])


def dense_codes(*columns: pa.Array) -> np.ndarray:
    """One number per row that is equal where all columns are."""
    codes = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        coded = column.dictionary_encode()
        codes = np.unique(codes * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]
    return codes


def term_bytes() -> np.ndarray:
    """A table of bytes: letters in lower case and all bytes beyond ASCII stay, others become 0."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[:ord("A")] = 0
    table[ord("Z") + 1:ord("a")] = 0
    table[ord("z") + 1:128] = 0
    return table


def runs_by_length(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, occurrences, documents) of terms up to 8 bytes, up to 16, up to 32 and so on."""
    raw = [text.as_buffer() or b"" for text in texts.cast(pa.binary())]
    data = term_bytes()[np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", dtype=np.uint8)]
    edges = np.flatnonzero((data[1:] != 0) != (data[:-1] != 0)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    docs = np.searchsorted(np.cumsum([1 + len(text) for text in raw]), starts, side="left")
    width = 8
    while len(starts):
        data = np.concatenate([data, np.zeros(width, dtype=np.uint8)])
        now = sizes <= width
        if now.any():
            yield count_runs(data, starts[now], sizes[now], docs[now], groups[docs[now]], width)
        starts, sizes, docs, width = starts[~now], sizes[~now], docs[~now], width * 2


def count_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, groups: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Sort terms of at most ``width`` bytes by group and count equal neighbours. ``docs`` ascends, and the sort keeps that order."""
    if width <= 16:
        words = [packed_words(data, starts + at, sizes - at) for at in range(0, width, 8)]
        order = radix_order([groups.astype(np.uint64), *words])
        terms = np.stack([word[order] for word in words], axis=1).astype(">u8").view(f"S{width}")[:, 0]
    else:
        rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
        rows[np.arange(width) >= sizes[:, None]] = 0
        terms = rows.view(f"S{width}")[:, 0]
        order = np.argsort(terms, kind="stable")
        order = order[np.argsort(groups[order], kind="stable")]
        terms = terms[order]
    groups, docs = groups[order], docs[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (groups[1:] != groups[:-1])
    first = np.flatnonzero(new)
    new[1:] |= docs[1:] != docs[:-1]
    return terms[first], groups[first], np.diff(np.append(first, len(order))), np.add.reduceat(new, first, dtype=np.int64)


def packed_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one number that sorts like the bytes; bytes past the size are 0."""
    words = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))[starts].astype(np.uint64)
    unused = (8 * (8 - np.clip(sizes, 0, 8))).astype(np.uint64)
    return np.where(sizes > 0, words >> unused % 64 << unused % 64, np.uint64(0))


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by all words, the first one counting most: one radix sort per 16 bits, from the lowest."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order
