"""Token ids on disk, coded in 64-bit words (Simple-8b).

A word holds a 4-bit selector in its top bits and as many equal-width values as
fit in the other 60, first value lowest:

    selector  1   2   3   4   5   6   7   8   9  10  11  12  13  14  15
    values  120  60  30  20  15  12  10   8   7   6   5   4   3   2   1
    bits      0   1   2   3   4   5   6   7   8  10  12  15  20  30  60

Selector 0 is an escape: the next word is one value of up to 64 bits as it is.

A token table is a folder of Parquet files whose rows are blocks of whole
documents in ascending ``doc_id`` order: ``shard`` and ``block`` give the order,
``start`` the ids of the shard before the block, ``doc_ids`` and ``doc_tokens``
its documents, ``words`` the coded ids.  Blocks are decoded on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.token_ids import TextEncoder

COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1 << 16  # a block is closed once it holds so many ids

BLOCK_SCHEMA = (
    "shard int, block int, start long, doc_ids array<long>, doc_tokens array<long>, words binary"
)


def encode_words(values: np.ndarray) -> np.ndarray:
    """Code unsigned integers as 64-bit words; the caller keeps their number."""
    values = np.asarray(values)
    n = len(values)
    # Place of the narrowest sufficient width in WIDTHS[1:]; 15 is beyond all of them.
    need = np.zeros(n + COUNTS[1], np.uint8)
    for width in WIDTHS[1:]:
        if width < 8 * values.dtype.itemsize:
            need[:n] += values >= values.dtype.type(1 << int(width))
    # A selector fits where the widest of the values it would take is narrow enough.
    # One that fits implies all that hold fewer, so their number names the best.
    widest, covered = need, 1
    fitting = np.zeros(n, np.uint8)
    for s in range(15, 0, -1):
        while covered < COUNTS[s]:
            step = min(covered, COUNTS[s] - covered)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            covered += step
        fitting += widest[:n] <= s - 1
    selector = (16 - fitting.astype(np.int64)) % 16
    following = (np.arange(n) + COUNTS[selector]).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = following[i]
    start = np.array(starts, np.int64)
    chosen = selector[start]
    place = np.arange(len(start)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(start) + int((chosen == 0).sum()), np.uint64)
    padded = np.append(values.astype(np.uint64), np.zeros(COUNTS.max(), np.uint64))
    words[place[chosen == 0] + 1] = padded[start[chosen == 0]]
    for s in np.unique(chosen[chosen > 0]):
        rows = chosen == s
        word = np.full(int(rows.sum()), int(s) << 60, np.uint64)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            word |= padded[start[rows] + k] << np.uint64(k * WIDTHS[s])
        words[place[rows]] = word
    return words


def decode_words(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values coded in ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == 0).tolist():
        if not raw[i]:
            raw[i + 1] = True
    count = np.where(raw, 0, COUNTS[selector])
    start = np.cumsum(count) - count
    values = np.zeros(int(count.sum()), np.uint64)
    escapes = np.flatnonzero((selector == 0) & ~raw)
    values[start[escapes]] = words[escapes + 1]
    for s in np.unique(selector[~raw & (selector > 1)]):
        rows = ~raw & (selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[start[rows] + k] = words[rows] >> np.uint64(k * WIDTHS[s]) & mask
    return values[:n]


def write_token_table(
    documents: DataFrame, path: str, vocabulary: str, end_id: int, text: str = "text"
) -> None:
    """Encode every whole text and write its ids, ``end_id`` last, as a token table.

    ``documents`` needs a unique ``doc_id`` and the text column; other columns
    are ignored.  A null or empty text gives a document of the end id alone;
    an empty input an empty table.
    """
    encoder = TextEncoder(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        docs: list[int] = []
        ids: list[np.ndarray] = []
        held = 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "block": block,
                        "start": before,
                        "doc_ids": docs,
                        "doc_tokens": [len(x) for x in ids],
                        "words": encode_words(np.concatenate(ids)).astype("<u8").tobytes(),
                    }
                ],
                schema=arrow_schema,
            )

        for batch in batches:
            texts = batch.column(1)
            names = batch.column(0).to_pylist()
            at = 0
            for first in range(0, len(texts), 256):
                for x in encoder.encode(texts.slice(first, 256).to_pylist(), end_id):
                    docs.append(names[at])
                    ids.append(x)
                    at += 1
                    held += len(x)
                    if held >= BLOCK_IDS:
                        yield closed()
                        block, before = block + 1, before + held
                        docs, ids, held = [], [], 0
        if docs:
            yield closed()

    arrow_schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("block", pa.int32()),
            ("start", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())),
            ("words", pa.binary()),
        ]
    )
    (
        documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    table = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    held = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = table.groupBy("shard").agg(F.sum(held).alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, docs, tokens, words = (batch.column(i)[row].as_py() for i in range(4))
                ends = np.cumsum(tokens)
                ids = decode_words(np.frombuffer(words, "<u8"), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(start + ends - tokens, pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        table.join(F.broadcast(shards), "shard")  # a row per task that wrote
        .select((F.col("start") + F.col("shard_start")).alias("start"), "doc_ids", "doc_tokens", "words")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
