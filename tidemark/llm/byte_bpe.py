"""Byte-level BPE encoding and decoding.

A text is cut into words by the vocabulary's pattern.  A word that is no token
itself starts as single bytes, and the adjacent pair of lowest rank is merged
until no pair is left that makes a token.  A task folds a word once and keeps its
ids, so that texts are mostly looked up.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the vocabulary's merges never cross.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KNOWN_WORDS = 1 << 18  # words that a task keeps with their ids: some 50 MB
_LONGEST_KNOWN = 1000  # letters of a word that is kept


def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a rank file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: adjacent pieces are merged, lowest rank and then leftmost first."""
    if word in ranks:  # a word that is a token is not taken apart
        return [ranks[word]]
    size = len(word)
    # Where the piece that starts at a place ends, and where the one before it starts.
    end, before = [*range(1, size + 1), 0], [*range(-1, size)]
    joins = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(joins)
    while joins:
        _, start, stop = heappop(joins)
        middle = end[start]
        if end[middle] != stop:
            continue  # one of the two was merged with another piece
        end[start], end[middle], before[stop] = stop, size, start
        for left, right in ((before[start], stop), (start, end[stop])):
            if left >= 0 and right and word[left:right] in ranks:
                heappush(joins, (ranks[word[left:right]], left, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


class _Words(dict):
    """Ids of words as raw 32-bit integers, folded when first asked for."""

    def __init__(self, ranks: dict[bytes, int], limit: int):
        self.ranks, self.limit = ranks, limit

    def __missing__(self, word: str) -> bytes:
        ids = array("i", fold_merges(word.encode(), self.ranks)).tobytes()
        if len(self) < self.limit and len(word) <= _LONGEST_KNOWN:
            self[word] = ids
        return ids


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text, to ``documents``.

    ``ranks`` must hold all single bytes.  A null or empty text has no ids.
    Special tokens are ordinary text.  A column named ids is replaced.
    """
    limit = KNOWN_WORDS

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, cut = _Words(ranks, limit), regex.compile(PATTERN).findall
        for batch in batches:
            ids = [b"".join(map(words.__getitem__, cut(each.as_py() or ""))) for each in batch]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return documents.withColumn("ids", encoded(F.col(text).cast("string")))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null if one is unknown."""
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    tokens = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return _let(
        _let(tokens, lambda tokens: F.transform(ids, lambda i: F.get(tokens, i))),
        lambda parts: F.when(~F.exists(parts, lambda x: x.isNull()), F.unhex(F.array_join(parts, ""))),
    )
