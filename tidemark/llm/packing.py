"""Pack documents into fixed-length training sequences, similar documents together.

Each document's token ids are hashed to a short vector (a sum of one fixed
random direction per id), whose direction is placed on a Hilbert curve.
Documents are range-sorted by their place on the curve and laid end to end, so
the documents that share a sequence resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.token_ids import TextEncoder

DIMENSIONS = 4
BITS = 12  # per dimension


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of integer points (one row each) in a cube of side 2**bits.

    Walks from the coarsest bit to the finest: each bit of each coordinate
    names a half of the current cube, whose orientation is undone (reflection
    or exchange with the first axis) before the next finer bit is read.
    """
    x = np.asarray(points, np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = x[axis] >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | x[axis] >> bit & 1
    return keys


def curve_keys(ids: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, each given by its (never empty) token ids."""
    sums = np.array([directions[x].sum(axis=0, dtype=np.float64) for x in ids])
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.clip((sums + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def token_table(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id, curve key, number of tokens and raw ids of every document, written once."""
    encoder = TextEncoder(vocabulary)
    directions = np.random.default_rng(7).standard_normal((encoder.size, DIMENSIONS), np.float32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = list(encoder.encode(part.column(1).to_pylist(), end_id))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(curve_keys(ids, directions)),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    names=["doc_id", "curve_key", "ids"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(rows.mapInArrow(encoded, "doc_id long, curve_key long, ids binary"), "tokens")


def pack_documents(
    documents: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2
) -> DataFrame:
    """Cut all documents, in curve order, into sequences of ``length`` tokens.

    Returns a row per piece of a document: doc_id, start (its first token's
    place in the document), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence.  Every token lies in
    exactly one piece.  Each task fills its own sequences; what is left at its
    end goes into sequences of falling powers of two, so none needs padding.

    A null or empty text is a document of the end id alone; repeated texts lie
    next to each other; an empty input gives no rows; other columns are ignored.
    """
    tokens = token_table(documents, vocabulary, end_id)
    dtype = TextEncoder(vocabulary).dtype

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence, room, offset = first_id, length, 0
        held: list[tuple] = []  # pieces of the open sequence

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)],
                names=names,
            )

        full: list[tuple] = []
        for batch in batches:
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(raw.as_buffer(), dtype).astype("<u4")
                start = 0
                while start < len(ids):
                    n = min(room - offset, len(ids) - start)
                    held.append((doc, start, n, ids[start : start + n].tobytes(), len(ids), sequence, offset))
                    start, offset = start + n, offset + n
                    if offset == room:
                        full += held
                        held, offset, sequence = [], 0, sequence + 1
                        if len(full) >= 2048:
                            yield batch_of(full)
                            full = []
        rest, total = held, offset
        room, offset = 0, 0
        for doc, start, n, raw, doc_tokens, _, _ in rest:
            while n:
                if offset == room:
                    sequence += room > 0
                    room, offset = 1 << total.bit_length() - 1, 0
                    total -= room
                k = min(n, room - offset)
                full.append((doc, start, k, raw[: 4 * k], doc_tokens, sequence, offset))
                raw, start, n, offset = raw[4 * k :], start + k, n - k, offset + k
        if full:
            yield batch_of(full)

    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.binary() if c == "ids" else pa.int64() for c in names]
    return (
        tokens.repartitionByRange("curve_key", "doc_id")
        .sortWithinPartitions("curve_key", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(packed, schema)
    )
