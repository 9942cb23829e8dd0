"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.common import unpacked, written

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
UNSEEN = 1e-3
"""Part of an entry's mean frequency that every language gets, also one that lacks it."""


def words_of(text: str) -> Counter:
    """How often each word occurs. Number signs alone, such as ½ or Ⅷ, are no word."""
    counts = Counter(LETTERS.findall(text.lower()))
    for sign in [word for word in counts if not word.isalpha() and not any(map(str.isalpha, word))]:
        del counts[sign]
    return counts


class LanguageModel:
    """Log frequencies per language of words and of character n-grams of 5 letters down to 1.

    A word seen in training is scored by its own frequency in each language. Any other
    word gets the mean of its longest n-grams that training knows. ``entries`` holds the
    words under 0 and the n-grams of n letters under n, each with its row in ``scores``;
    row 0 is for a word that training did not see.
    """

    def __init__(self, languages: list[str], entries: dict[int, dict[str, int]], scores: np.ndarray):
        self.languages, self.rows, self.scores = languages, entries, scores

    def known_grams(self, word: str) -> list[int]:
        """Rows of the longest n-grams of a word that training knows."""
        marked = f"<{word}>"
        for n in range(5, 0, -1):
            rows = self.rows[n]
            found = [rows[gram] for i in range(len(marked) - n + 1) if (gram := marked[i:i + n]) in rows]
            if found:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and the share of the evidence for it, 0 to 1."""
        counts = words_of(text) if text else {}
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.fromiter(map(self.rows[0].get, counts, repeat(0)), int, len(counts))
        totals = np.fromiter(counts.values(), float, len(counts)) @ self.scores[rows]
        grams, weights = [], []
        for word in compress(counts, rows == 0):
            found = self.known_grams(word)
            grams += found
            weights += [counts[word] / len(found)] * len(found) if found else []
        if grams:
            totals += np.array(weights) @ self.scores[grams]
        means = totals / counts.total()
        best = int(means.argmax())
        # Softmax of the mean score of a word.
        return self.languages[best], float(1 / np.exp(means - means[best]).sum())


def _sample(labelled: DataFrame, text: str, lang: str, per_language: int) -> DataFrame:
    """Different texts of each language: all of them, or about ``per_language`` with the smallest hashes."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("order"))
    # Only hashes are counted; equal texts count once, however many copies there are.
    sizes = rows.select("lang", "order").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    place = F.col("order") / F.lit(2.0 ** 64) + 0.5
    chosen = rows.join(F.broadcast(sizes), "lang").where(place * F.col("texts") <= per_language)
    return chosen.groupBy("lang", "order").agg(F.first("text").alias("text"))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, texts in batch.groupby("lang")["text"]:
            counts = Counter()
            for text in texts:
                counts.update(words_of(text))
            if counts:
                yield pd.DataFrame({"lang": name, "letters": 0, "entry": list(counts), "n": list(counts.values())})


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, words in batch.groupby("lang"):
            counts = Counter()
            for word, n in zip(words["entry"], words["n"].tolist()):
                marked = f"<{word}>"
                for letters in range(1, 6):
                    for i in range(len(marked) - letters + 1):
                        counts[marked[i:i + letters]] += n
            yield pd.DataFrame({"lang": name, "letters": list(map(len, counts)), "entry": list(counts), "n": list(counts.values())})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 6000, least: int = 3) -> LanguageModel:
    """Fit a model on up to about ``per_language`` different texts of every language.

    Each language has its own sample, so a rare one is learned from as many texts as a
    common one, or from all it has. The driver gets only the finished tables. Words and
    n-grams seen fewer than ``least`` times are left to the shorter n-grams. Rows with a
    null text or language are not used; without any labelled row every text is
    undetermined.
    """
    schema = "lang string, letters int, entry string, n long"
    total = lambda counts: counts.groupBy("lang", "letters", "entry").agg(F.sum("n").alias("n"))
    words = written(total(_sample(labelled, text, lang, per_language).mapInPandas(_count_words, schema)), "language-words")
    counts = written(words.unionByName(total(words.mapInPandas(_count_grams, schema))), "language-counts")
    totals = {(r["lang"], r["letters"]): r["n"] for r in counts.groupBy("lang", "letters").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({name for name, _ in totals})
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    kept = counts.groupBy("letters", "entry").agg(F.sum("n").alias("n"), by_language.alias("of")).where(F.col("n") >= least)
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    found = kept.select("letters", "entry", F.transform(names, lambda name: F.coalesce(F.col("of")[name], F.lit(0))).alias("counts")).toArrow()
    letters = found["letters"].to_numpy()
    seen = found["counts"].combine_chunks().flatten().to_numpy().reshape(len(letters), len(languages))
    shares = seen / np.array([[totals.get((name, n), 1) for name in languages] for n in range(6)])[letters]
    entries: dict[int, dict[str, int]] = {n: {} for n in range(6)}
    for row, (n, entry) in enumerate(zip(letters.tolist(), found["entry"].to_pylist()), 1):
        entries[n][entry] = row
    return LanguageModel(languages, entries, np.vstack([np.zeros((1, len(languages))), _log_frequencies(shares)]))


def _log_frequencies(shares: np.ndarray) -> np.ndarray:
    """Per entry its log frequency in each language, less the mean over the languages.

    An entry that a language lacks gets the same small part of its mean frequency in
    every language, so that a language with few texts is not favoured for unknown words.
    """
    if not shares.size:
        return shares
    logs = np.log((1 - UNSEEN) * shares + UNSEEN * shares.mean(axis=1, keepdims=True))
    return logs - logs.mean(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0. Equal texts get equal
    results; ties go to the language that sorts first. Input columns with an added
    name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), predict(F.col(text)).alias("found"))
    return unpacked(found.select("row", "found.lang_pred", "found.score"), docs.columns, ["lang_pred", "score"])
