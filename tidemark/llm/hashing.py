"""Vectorised 64-bit hashes of words and word n-grams over Arrow text columns.

Words are maximal runs of bytes other than space and \\t..\\r, with A-Z
lower-cased.  A word's hash is a polynomial over its bytes, taken for all words
of a block at once from prefix sums; multiplying by the inverse power moves
every word to the same origin, so equal words hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text hashed at once; a longer document is a block of its own

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD_NONE = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD = _FOLD_NONE.copy()
_FOLD[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for blocks of whole texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the offset of each text's words among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word may not run on into the next text
    starts_here[joined] = True
    ends_here[joined] = True
    start, end = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLD[data] * _power_table(_BASE, len(data)), out=sums[1:])
    words = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])
    return words, np.searchsorted(start, ends)


def window_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n bytes from each position on, where so many are left."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLD_NONE[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _power_table(_INVERSE, len(data) - n + 1))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions past the end see fewer."""
    total = words.copy()
    factor = 1
    for k in range(1, n):
        factor = factor * _BASE % (1 << 64)
        total[: len(words) - k] += words[k:] * np.uint64(factor)
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct n-word shingles; fewer words are one shingle."""
    for _, data, ends in text_blocks(texts):
        words, offsets = word_hashes(data, ends)
        grams = ngram_hashes(words, n)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                yield ngram_hashes(words[a:b], b - a)[:1]
            else:
                yield grams[:0]
