"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import unpacked, written

PIECE = 1_000_000
GRAM_BASE, WHOLE_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
"""Bases of two separate hashes: windows count as equal only if both agree."""
_powers: dict[int, list[np.ndarray]] = {}


def _power_tables(n: int, base: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2^64."""
    if base not in _powers or len(_powers[base][0]) <= n:
        _powers[base] = [np.cumprod(np.append(np.uint64(1), np.full(n, b, dtype=np.uint64))) for b in (base, pow(base, -1, 2**64))]
    return _powers[base]


def _hasher(data: np.ndarray, base: int) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes the strings of given starts and lengths in constant time each."""
    up, down = _power_tables(len(data), base)
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]))

    def hashes(starts, lengths):
        found = (sums[starts + lengths] - sums[starts]) * down[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xC2B2AE3D27D4EB4F)
        return found ^ (found >> np.uint64(29))

    return hashes


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every run of ``width`` values."""
    n, reach = len(values) - width + 1, 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:n], values[width - reach:width - reach + n])


def segments(pieces: list[bytes], length: int, gram: int) -> pd.DataFrame:
    """Runs of neighbouring windows of ``length`` bytes that share their minimizer.

    The minimizer of a window is the smallest hash among its substrings of ``gram``
    bytes. It depends on the window's bytes alone, so equal windows share it wherever
    they stand. ``whole`` hashes all bytes of a run with another base. Where ``gram`` is
    ``length``, a run is one window over and over, and ``whole`` hashes that window.
    ``loops`` marks runs in which the minimizer occurs twice, which may repeat themselves.
    """
    width = length - gram + 1
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    valid = np.zeros(len(data) - length + 1, dtype=bool)
    for end, size in zip(ends, sizes):
        valid[end - size:end - length + 1] = True
    grams = _hasher(data, GRAM_BASE)(np.arange(len(data) - gram + 1), gram)
    lowest = _sliding(grams, width, np.minimum)
    starts = np.flatnonzero(valid)
    values = lowest[starts]
    new = np.append(True, (values[1:] != values[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))

    lowest[~valid] = 0
    edge = np.zeros(width - 1, dtype=np.uint64)
    chosen = grams[grams == _sliding(np.concatenate([edge, lowest, edge]), width, np.maximum)]
    again = chosen[1:][chosen[1:] == chosen[:-1]]
    at = starts[first]
    piece = np.searchsorted(ends, at, side="right")
    whole = _hasher(data, WHOLE_BASE)(at, counts + length - 1 if gram < length else length)
    if gram == length:
        whole >>= np.uint64(32)  # one row per window: 96 bits of hash tell them apart and take less room than 128
    return pd.DataFrame({
        "piece": piece, "start": at - (ends - sizes)[piece], "n": counts, "minimizer": values[first].view(np.int64),
        "whole": whole.view(np.int64), "loops": np.isin(values[first], again)})


def _all_segments(parts: Iterator[tuple[int, int, bytes]], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """Segments of parts of texts, each given as (key, offset in the text, bytes)."""
    keys, offsets, pieces, size = [], [], [], 0

    def done() -> pd.DataFrame:
        found = segments(pieces, length, gram)
        return found.assign(key=np.array(keys)[found["piece"]], start=found["start"] + np.array(offsets)[found["piece"]]).drop(columns="piece")

    for key, start, part in parts:
        for offset in range(0, len(part) - length + 1, PIECE):
            keys.append(key)
            offsets.append(start + offset)
            pieces.append(part[offset:offset + PIECE + length - 1])
            size += len(pieces[-1])
            if size >= PIECE:
                yield done()
                keys, offsets, pieces, size = [], [], [], 0
    if pieces:
        yield done()


def repeated_ranges(bodies: DataFrame, length: int) -> DataFrame:
    """(key, start, end) of byte ranges whose every window of ``length`` bytes occurs elsewhere, from (key, body).

    Three rounds group windows by ever longer minimizers. A run of windows found twice as a
    whole is settled. If a minimizer comes with different surroundings, one of them only
    once, as at the edges of a repeated passage, one run of each kind goes on to the next
    round, which cuts it finer. In the last round every window is its own minimizer, so
    nothing stays open.
    """
    texts, ranges = bodies.where(F.octet_length("body") >= length), None
    texts = texts.withColumn("starts", F.array(F.lit(0))).withColumn("sizes", F.array(F.octet_length("body")))
    for gram in (length // 2, length - length // 25, length):
        def split(batches: Iterator[pd.DataFrame], gram: int = gram) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield from _all_segments(((row.key, start, row.body[start:start + size]) for row in batch.itertuples()
                                          for start, size in zip(row.starts.tolist(), row.sizes.tolist())), length, gram)

        found = written(texts.mapInPandas(split, "key long, start int, n int, minimizer long, whole long, loops boolean"), "segments")
        kinds = found.groupBy("minimizer", "whole").agg(
            F.count("*").alias("times"), F.min(F.struct("key", "start", "n")).alias("one"), F.max("loops").alias("loops"))
        twice = F.col("times") > 1
        if gram == length:
            twice = twice | (F.col("one.n") > 1)  # a window that equals the next one
            kinds = kinds.where(twice)  # nothing goes on from here, so single windows need not be kept
        kinds = written(kinds, "segment-kinds")
        settled = found.join(kinds.where(twice), ["minimizer", "whole"], "left_semi").select(
            "key", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))
        ranges = settled if ranges is None else ranges.unionByName(settled)
        if gram < length:
            mixed = kinds.groupBy("minimizer").agg(F.count("*").alias("kinds"), F.min("times").alias("least"), F.max("loops").alias("loops"))
            going_on = kinds.join(mixed.where("least = 1 and (kinds > 1 or loops)"), "minimizer", "left_semi").groupBy(F.col("one.key").alias("key")).agg(
                F.collect_list("one.start").alias("starts"), F.collect_list(F.col("one.n") + (length - 1)).alias("sizes"))
            texts = written(texts.select("key", "body").join(going_on, "key").dropDuplicates(["key"]), "open-texts")
    return ranges


def cut(body: bytes, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, int, int]:
    """The bytes outside the ranges, how many are inside, and in how many runs."""
    if starts is None:
        return body, 0, 0
    change = np.zeros(len(body) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    inside = np.cumsum(change[:-1]) > 0
    runs = int(inside[0]) + int((inside[1:] & ~inside[:-1]).sum())
    return np.frombuffer(body, dtype=np.uint8)[~inside].tobytes(), int(inside.sum()), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    A byte is removed if a string of ``length`` bytes covers it that starts at another
    place too, in the same or any other document. Strings never cross documents. All
    occurrences go, the first included. ``kept`` holds the bytes that are left; a cut can
    fall inside a character.

    All comparisons are counts per hash (see ``repeated_ranges``): no pair of documents is
    ever formed, and a passage in every document costs no more than others.

    A null text is empty. Texts shorter than ``length`` bytes stay as they are. Repeated rows are
    copies of each other. Input columns with an added name are replaced.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    bodies = docs.select(F.xxhash64(doc_id, text).alias("key"), body.alias("body"))

    # Ranges of at least ``length`` bytes whose starts are less than that apart are one range.
    merged = repeated_ranges(bodies, length).groupBy("key", F.expr(f"start div {length}")).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    ranges = written(merged.groupBy(F.col("key").alias("range_key")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-ranges")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def take_out(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame([cut(*row) for row in zip(*columns)], columns=["kept", "n_removed", "n_spans"])

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(doc_id, text).alias("key"), body.alias("body"))
    done = rows.join(ranges, F.col("key") == F.col("range_key"), "left").select(
        "row", F.octet_length("body").cast("long").alias("n_bytes"), take_out("body", "starts", "ends").alias("cut"))
    return unpacked(done.select("row", "n_bytes", "cut.*"), docs.columns, ["kept", "n_bytes", "n_removed", "n_spans"])
