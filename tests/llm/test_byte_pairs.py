"""Token ids must equal those of the tiktoken library, and decode to the text they came from."""

import os
import random

import pytest
import regex
import tiktoken

from factorflow.llm import byte_pairs

ODD_TEXTS = [None, "", " ", "\n\n  \t x", "don't  stop", "Ünïcode ß 漢字 🙂🙂", "a" * 70, "\x00 ﻿", "1234567890" * 5, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_merges_equal_the_library(ranks, library):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdehinorst éß漢\n1'") for _ in range(rng.randint(1, 90))) for _ in range(2000)]
    # One piece of several levels of the tree, with many equal pairs.
    texts += ["ab" * 3000 + "hello" * 200, "z" * 2500]
    for text in texts:
        got = [i for piece in regex.findall(byte_pairs.SPLIT_PATTERN, text) for i in byte_pairs.merge_piece(piece.encode(), ranks)]
        assert got == library.encode_ordinary(text)


def test_texts_round_trip(spark, ranks, library):
    codec = byte_pairs.BytePairs(spark, ranks)
    docs = spark.createDataFrame([(i, t, "old", {"k": "v"}) for i, t in enumerate([*ODD_TEXTS, ODD_TEXTS[4]])], "doc_id long, text string, ids string, extra map<string,string>")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, codec), codec).withColumn("joined", byte_pairs.joined_ids("ids"))
    rows = coded.collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and rows[0].extra == {"k": "v"}
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.payload).decode() == (row.text or "")
        assert row.joined == " ".join(map(str, row.ids))
    assert byte_pairs.encode_texts(docs.limit(0), codec).count() == 0


def test_known_pieces_and_parts_do_not_change_results(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 3)
    encoder = byte_pairs.TextEncoder(ranks, byte_pairs.SPLIT_PATTERN)
    texts = ["gleeb snorvat gleeb", "", "blorf gleeb quazzle", "snorvat"] * 3
    parts = [encoder.encode(group).to_pylist() for group in byte_pairs.groups_of(texts, 20)]
    assert len(parts) > 2 and sum(parts, []) == library.encode_ordinary_batch(texts)
    assert len(encoder.known) <= 3


def test_a_vocabulary_without_all_bytes_is_refused(spark):
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(spark, {b"a": 0})
