"""Distances between sources against plain counting with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from factorflow.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "text string, lang string, source string, item string, value map<string,int>"


def plain_audit(rows, min_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in held[lang].items() if n >= min_docs]
        sources = {source: n for (other, source), n in counts.items() if other == lang}

        def shares(n):
            total = sum(n[term] for term in kept)
            return {term: 1 + 10**9 * (n[term] + 2) // (total + 2 * len(kept)) for term in kept}

        p = {source: shares(n) for source, n in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        distance = lambda a, b: (a - b) ** 2 // (a + b)
        for source, n in sources.items():
            pairs = [(-sum(distance(p[source][t], p[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            terms = [(-distance(p[source][t], q[t]), t.encode()) for t in kept if n[t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_docs():
    rng = random.Random(4)
    words = ["a", "Seven77letters", "exactly8", "eightlet", "nineletts", "sixteenlettersxx", "seventeenlettersx", "größe", "漢字漢字漢字", "x" * 33, "y" * 70, "it's", "B_c"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 30))), f"l{i % 2}", f"s{i % 5}", "old", {"a": 1}) for i in range(60)]
    return rows + [(None, None, None, None, None), ("", "l0", "only empty", None, None), ("12 !?", "l1", None, None, None), ("alone", "l9", "s", None, None),
                   ("z" * 5000 + " a", "l0", "s1", None, None), rows[0], rows[0], ("a a", "", "", None, None), ("a", None, "s2", None, None)]


def test_audit_equals_plain_counting(spark, monkeypatch):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_docs, characters in ((3, 1 << 23), (1, 50)):
        monkeypatch.setattr(source_divergence, "GROUP_CHARACTERS", characters)
        found = source_divergence.audit(docs, min_docs, top=4).collect()
        assert sorted(map(tuple, found)) == plain_audit(rows, min_docs, 4)
    assert source_divergence.audit(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_do_not_overflow(spark):
    n, total, terms = 3 * 10**14, 8 * 10**15, 10**6
    want = 1 + 10**9 * (n + 2) // (total + 2 * terms)
    assert source_divergence.shares(np.array([n]), np.array([total]), terms).tolist() == [want]
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert row.select(source_divergence.share(row.n, row.total, row.terms)).first()[0] == want


def test_packed_words_sort_like_bytes():
    terms = sorted({bytes([97 + i % 3] * (1 + i % 16)) + bytes([200 - i]) for i in range(60)})
    for width in (8, 16, 32):
        own = [term for term in terms if width // 2 * (width > 8) < len(term) <= width]
        shuffled = random.Random(1).sample(own, len(own))
        found = list(source_divergence.runs_by_length(pa.array(shuffled, pa.binary()), np.zeros(len(own), dtype=np.int64)))
        assert [bytes(term) for run in found for term in run[0]] == own
