"""Byte-level byte pair encoding of texts, and back.

A text is cut into pieces by the tokenizer's split pattern. A piece that is a
token of the vocabulary becomes that token. Any other piece starts as single
bytes; the adjacent pair whose joined bytes have the lowest rank is merged,
the leftmost first, until no pair is a token.

The merges of a piece run on a segment tree over its byte positions, 32 children
to a node. A leaf holds the rank of the pair that starts there and every inner
node the leftmost lowest rank below it, so the root names the next merge, and a
merge updates three leaves and the nodes above them. A piece of n bytes takes O(n log n) steps, also when it is one
run of a million letters.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the public 50k byte-level vocabularies cut a text into pieces."""

NO_RANK = 1 << 40
FAN_OUT = 32
GROUP_CHARACTERS = 1 << 20
KNOWN_PIECES = 1 << 19
KNOWN_LENGTH = 64
AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one ``base64(token) rank`` a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 2))
    before = list(range(-1, n))
    # A pair is one number, rank * n + position: the lower rank wins, then the leftmost.
    nothing = NO_RANK * n
    pairs = [rank_of(piece[i:i + 2], NO_RANK) * n + i for i in range(n - 1)] + [nothing]
    levels = [pairs]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    root, steps = levels[-1], list(zip(levels, levels[1:]))
    while (lowest := min(root)) < nothing:
        left = lowest % n
        right = end[left]
        after = end[left] = end[right]
        before[after] = left
        previous = before[left]
        pairs[right] = nothing
        pairs[left] = rank_of(piece[left:end[after]], NO_RANK) * n + left if after < n else nothing
        if previous >= 0:
            pairs[previous] = rank_of(piece[previous:after], NO_RANK) * n + previous
        for below, above in steps:
            previous, left, right = previous // FAN_OUT, left // FAN_OUT, right // FAN_OUT
            for node in {max(previous, 0), left, right}:
                above[node] = min(below[node * FAN_OUT:(node + 1) * FAN_OUT])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class TextEncoder:
    """Encodes texts inside one task.

    The pieces of some texts are coded as distinct ones first, so that Python looks at each of them
    once. Token ids of pieces stay known from batch to batch; all are dropped once there are too
    many, so memory is bounded.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        pieces, ends = [], [0]
        for text in texts:
            pieces += self.split(text)
            ends.append(len(pieces))
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        ids = pa.array([self.ids_of(piece) for piece in coded.dictionary.to_pylist()], pa.list_(pa.int32()))
        found = ids.take(coded.indices)
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends)), found.values)

    def ids_of(self, piece: str) -> list[int]:
        ids = self.known.get(piece)
        if ids is None:
            ids = merge_piece(piece.encode(), self.ranks)
            if len(self.known) >= KNOWN_PIECES:
                self.known.clear()
            if len(piece) <= KNOWN_LENGTH:
                self.known[piece] = ids
        return ids


def groups_of(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """Runs of texts of about so many characters, each of one text at least."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    yield group


class BytePairs:
    """A vocabulary as two column functions, ``encode`` and ``decode``.

    The vocabulary has as many entries as its file, whatever the corpus, and is broadcast once.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        shared = spark.sparkContext.broadcast(ranks)
        self.encode = F.arrow_udf(encoder(shared, pattern), "array<int>")
        self.decode = F.arrow_udf(decoder(shared), "binary")


def encoder(shared: Broadcast, pattern: str) -> Callable:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = TextEncoder(shared.value, pattern)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch)
            yield pa.concat_arrays([one.encode(group) for group in groups_of(texts, GROUP_CHARACTERS)])

    return encode


def decoder(shared: Broadcast) -> Callable:
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            flat = batch.flatten().to_numpy()
            # As Python numbers a whole batch would take far more memory than its text.
            ids = chain.from_iterable(flat[first:first + AT_ONCE].tolist() for first in range(0, len(flat), AT_ONCE))
            lengths = batch.value_lengths().fill_null(0).to_pylist()
            yield pa.array([b"".join(map(tokens.__getitem__, islice(ids, n))) for n in lengths], pa.binary())

    return decode


def encode_texts(docs: DataFrame, codec: BytePairs, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids``; an equal input column is replaced.

    A null or empty text has no ids. Every other column stays as it is.
    """
    return docs.withColumn(ids, codec.encode(F.col(text)))


def decode_ids(docs: DataFrame, codec: BytePairs, ids: str = "ids", payload: str = "payload") -> DataFrame:
    """Add the bytes that the ids stand for as ``payload``; null or empty ids give no bytes. An unknown id is an error."""
    return docs.withColumn(payload, codec.decode(F.col(ids)))


def joined_ids(ids: str) -> Column:
    """Decimal ids with one space between them."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")
