"""Compress vectors to one small number per part, by codebooks learnt from them.

A vector of whole numbers is cut into parts, and each part is replaced by the
number of the nearest entry in that part's codebook.  The nearest entry is
searched by sums: a part and an entry are at least as far apart as the squared
gap of their component sums over their width, so the entries are visited outward
from the part's own sum and most are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written

#: Components are held to this size either way, so that squared distances of
#: vectors with up to 1,000 components fit 64 bits.
LARGEST = 1 << 25

Codebooks = list[np.ndarray]  # one for each part: a row for each entry


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; ties go to the lower number."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, own = sums[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    number = np.full(len(parts), len(entries))
    above = np.searchsorted(sums, own)
    everyone = np.arange(len(parts))
    sides = [(everyone, above, 1), (everyone, above - 1, -1)]
    while sides:
        going_on = []
        for who, at, step in sides:
            left = (at >= 0) & (at < len(entries))
            who, at = who[left], at[left]
            gap = (sums[at] - own[who]).astype(np.float64)
            # The margin covers rounding; an entry at exactly the best distance may have a lower number.
            near = gap**2 <= best[who] * (entries.shape[1] * (1 + 1e-12))
            who, at = who[near], at[near]
            if not len(who):
                continue
            entry = order[at]
            distance = ((parts[who] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[who]) | (distance == best[who]) & (entry < number[who])
            best[who[better]], number[who[better]] = distance[better], entry[better]
            going_on.append((who, at + step, step))
        sides = going_on
    return number, best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows; all must have ``width`` components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.clip(values, -LARGEST, LARGEST).reshape(-1, width)


def _complete(vector: Column) -> Column:
    """True for vectors with components, none of them null."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.lit(False))


def _width(books: Codebooks) -> int:
    return sum(book.shape[1] for book in books)


def _parts(vectors: np.ndarray, books: Codebooks) -> Iterator[np.ndarray]:
    yield from np.split(vectors, np.cumsum([book.shape[1] for book in books])[:-1], axis=1)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Learn a codebook for each of ``parts`` consecutive parts of the vectors.

    ``vectors`` has vec_id and ``vector``, an array<long>.  The codebooks start
    as the parts of the ``entries`` smallest vec_ids.  In each of ``rounds``
    rounds every part of every vector goes to its nearest entry, and each entry
    moves to the floored mean of its parts; an entry without any stays.  A round
    is one job: tasks send sums and counts, never vectors.

    Vectors that are null, empty or hold a null take no part, nor do those of
    another length than the smallest vec_id's.  Where the length cannot be cut evenly, the first parts
    are one longer.  Repeated rows count each.  Without vectors there are no
    codebooks.
    """
    kept = vectors.where(F.col("vec_id").isNotNull() & _complete(F.col("vector")))
    rows = written(kept.select("vec_id", "vector"), "whole-vectors")
    first = rows.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    width = len(first[0].vector)
    start = np.array([r.vector for r in first if len(r.vector) == width], np.int64)
    books = np.array_split(np.clip(start, -LARGEST, LARGEST), parts, axis=1)
    rows = rows.where(F.size("vector") == width)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(books), "slot long, total long, n long")
        moved = np.concatenate(books, axis=1)
        # One row for each component of each entry, however many vectors there are.
        for slot, total, n in sums.groupBy("slot").agg(F.sum("total"), F.sum("n")).collect():
            moved[divmod(slot, width)] = total // n
        books = list(_parts(moved, books))
    return books


def _sums(books: Codebooks):
    width, entries = _width(books), len(books[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((entries, width), np.int64)
        n = np.zeros((entries, width), np.int64)
        for batch in batches:
            end = 0
            for part, book in zip(_parts(_matrix(batch.column(0), width), books), books, strict=True):
                number, _ = nearest_entries(part, book)
                begin, end = end, end + part.shape[1]
                np.add.at(total[:, begin:end], number, part)
                n[:, begin:end] += np.bincount(number, minlength=entries)[:, None]
        slots = np.flatnonzero(n)
        columns = [slots, total.ravel()[slots], n.ravel()[slots]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["slot", "total", "n"])

    return sums


def encode(books: Codebooks, vector: Column) -> Column:
    """A vector's codes and what they lose: struct<codes: array<int>, error: long>.

    ``error`` is the squared distance between the vector and the entries that
    stand for it.  Null for vectors that are null, hold a null or have another
    length than the codebooks', and where there are no codebooks.
    """
    width = _width(books)

    @F.arrow_udf("codes array<int>, error long")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            numbers, error = [], np.zeros(len(vectors), np.int64)
            for part, book in zip(_parts(_matrix(vectors, width), books), books, strict=True):
                number, distance = nearest_entries(part, book)
                numbers.append(number)
                error += distance
            codes = np.stack(numbers, axis=1).astype(np.int32)
            ends = pa.array(np.arange(len(codes) + 1) * len(books), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)], names=["codes", "error"]
            )

    nothing = F.lit(None).cast("struct<codes: array<int>, error: bigint>")
    if not width:
        return nothing
    fits = _complete(vector) & (F.size(vector) == width)
    # Rows that do not fit are coded as zeros and then set to null, so that every batch is one matrix.
    zeros = F.array_repeat(F.lit(0).cast("long"), width)
    return F.when(fits, coded(F.when(fits, vector).otherwise(zeros))).otherwise(nothing)
