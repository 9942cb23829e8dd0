"""Quality rules: simple text statistics and bands of n-gram perplexity per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import unpacked, written

ORDER = 4
BITS = 15
"""Bits of an n-gram that each character takes; characters beyond 2^15 - 2 share codes."""
CHUNK = 1_000_000
STRETCH = 200
ODD = 0.2
"""A stretch whose log probability per character is this far below the model's mean may be in another language."""
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def _mask(n: int) -> int:
    return (1 << (BITS * n)) - 1


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a million characters, so that their arrays stay small."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each character, packed into 64 bits, and each text's length.

    Letter case is ignored and the start of a text is padded with zeros.
    """
    codes, lengths = [], []
    for text in texts:
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths.append(len(points))
        codes += [np.zeros(ORDER - 1, dtype=np.int64), points.astype(np.int64) % _mask(1) + 1]
    joined = np.concatenate(codes)
    packed = np.zeros(len(joined) - ORDER + 1, dtype=np.int64)
    for i in range(ORDER):
        packed = (packed << BITS) | joined[i:len(joined) - ORDER + 1 + i]
    ends = np.cumsum(np.array(lengths) + ORDER - 1) - ORDER + 1
    keep = np.ones(len(packed), dtype=bool)
    for end in ends[:-1]:
        keep[end:end + ORDER - 1] = False
    return packed[keep], np.array(lengths)


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each n-gram occurs in all texts of a language: (lang, gram, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                for texts in _chunks([t for t in rows["text"] if t]):
                    grams, counts = np.unique(_grams(texts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})

    rows = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class KneserNey:
    """An interpolated, modified Kneser-Ney model of characters in sorted arrays.

    ``levels[n - 1]`` holds the n-grams in order with their log probabilities, and
    their contexts in order with the log weight of backing off from them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        found = [(grams[order], counts[order])]
        for n in range(ORDER - 1, 0, -1):
            # Below the top, a count is the number of different characters seen before the n-gram.
            found.append(np.unique(found[-1][0] & _mask(n), return_counts=True))
        self.levels = []
        self.unseen = -np.log(len(found[-1][0]) + 1)
        shorter = np.full(len(found[-1][0]), np.exp(self.unseen))
        for n, (grams, counts) in enumerate(reversed(found), 1):
            if n > 1:
                below = self.levels[-1]
                shorter = np.exp(below[1][_find(below[0], grams & _mask(n - 1))[0]])
            contexts, of = np.unique(grams >> BITS, return_inverse=True)
            removed = self._discounts(counts)[np.minimum(counts, 3)]
            totals = np.bincount(of, counts)
            back = np.maximum(np.bincount(of, removed) / totals, 1e-6)
            chance = (counts - removed) / totals[of] + back[of] * shorter
            self.levels.append((grams, np.log(chance), contexts, np.log(back)))
        self.usual = np.average(self.levels[-1][1], weights=found[0][1])

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """What is taken off counts of 1, 2, and 3 or more."""
        ones, twos, threes, fours = (max(1, int((counts == n).sum())) for n in range(1, 5))
        y = ones / (ones + 2 * twos)
        raw = [0.0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
        return np.array([min(max(d, 0.05 * n), 0.95 * n) for n, d in enumerate(raw)])

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            table, chances, contexts, back = self.levels[n - 1]
            keys = grams[left] & _mask(n)
            at, hit = _find(table, keys)
            out[left[hit]] += chances[at[hit]]
            left, keys = left[~hit], keys[~hit]
            if not len(left):
                return out
            at, hit = _find(contexts, keys >> BITS)
            out[left[hit]] += back[at[hit]]
        out[left] += self.unseen
        return out


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, KneserNey]:
    """One model per language from the counts of every n-gram in all texts.

    The driver and each Python worker hold all models: up to 32 bytes for each different
    n-gram of each order.
    """
    counts = count_grams(docs, text, lang).toArrow().to_pandas()
    return {name: KneserNey(rows["gram"].to_numpy(), rows["n"].to_numpy()) for name, rows in counts.groupby("lang")}


def total_log_chance(models: dict[str, KneserNey], language: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The log probability and length of each text, by the model of its language.

    Stretches of ``STRETCH`` characters that read much worse than usual get the score of
    the language that fits them best, so a passage in another language is no noise.
    """
    grams, lengths = _grams(texts)
    firsts = np.cumsum(lengths) - lengths
    per_text = -(-lengths // STRETCH)
    starts = np.concatenate([np.arange(first, first + n, STRETCH) for first, n in zip(firsts, lengths)])
    sizes = np.diff(np.append(starts, len(grams)))
    model = models[language]
    scores = np.add.reduceat(model.log_chances(grams), starts)
    odd = scores < sizes * (model.usual - ODD)
    if odd.any():
        part = grams[np.repeat(odd, sizes)]
        part_starts = np.cumsum(sizes[odd]) - sizes[odd]
        for other in models.values():
            scores[odd] = np.maximum(scores[odd], np.add.reduceat(other.log_chances(part), part_starts))
    return np.add.reduceat(scores, np.cumsum(per_text) - per_text), lengths


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows)."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
        windows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        covered = np.zeros(len(words), dtype=bool)
        for offset in range(3):
            covered[order[1:][same] + offset] = True
            covered[order[:-1][same] + offset] = True
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", width: float = 3.0, min_words: int = 50,
          max_repeated: float = 0.5) -> DataFrame:
    """Add text statistics, ``perplexity``, ``base_failed`` and ``kept`` to every row.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeated`` of their words in repeated 3-word windows. The others are kept if
    their log perplexity per character lies in the band of their language: at most
    ``width`` interquartile ranges below the first or above the third quartile of that
    language. Too low means boilerplate or endless repetition, too high means noise.

    A null language is a language of its own. A null or empty text has no words, null
    perplexity and fails. Equal texts of one language get equal results. Input columns
    with an added name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text, lang))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, perplexity double")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, languages in batches:
            texts = [t or "" for t in texts]
            found = pd.DataFrame([text_statistics(t) for t in texts], columns=[
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
            perplexity = np.full(len(texts), np.nan)
            for name, rows in pd.Series(range(len(texts))).groupby(languages.to_numpy()):
                places = [i for i in rows if texts[i]]
                done = 0
                for chunk in _chunks([texts[i] for i in places]):
                    sums, lengths = total_log_chance(shared.value, name, chunk)
                    perplexity[places[done:done + len(chunk)]] = np.exp(-sums / lengths)
                    done += len(chunk)
            yield found.assign(perplexity=pd.Series(perplexity).astype(object).where(~np.isnan(perplexity), None))

    language = F.coalesce(lang, F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), language.alias("language"), measure(F.col(text), language).alias("found"))
    rows = written(rows.select("row", "language", "found.*"), "text-statistics")
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    log = F.log("perplexity")
    quartiles = rows.where(~F.col("base_failed")).groupBy("language").agg(F.percentile_approx(log, [0.25, 0.75], 10_000).alias("q"))
    # One row for each language that has a model, so this is as small as the models' index.
    bands = quartiles.select("language", (F.col("q")[0] - width * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                             (F.col("q")[1] + width * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    judged = rows.join(F.broadcast(bands), "language", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(log.between(F.col("low"), F.col("high")), F.lit(False)))
    return unpacked(judged, docs.columns, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "perplexity", "base_failed", "kept"])
