"""Exact top-k search by inner product, skipping what cannot reach the top."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024


def whole(vector: Column) -> Column:
    """True where a vector is not null and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def quantised(vector: Column, scale: int = 64) -> Column:
    """Integer components floor(scale * x), taken in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other vectors for every query, by integer inner product.

    ``vectors`` has vec_id and an array<long> ``vector``; ``queries`` says which
    of its rows are queries.  Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id; fewer where there are fewer.  Vectors meet only
    those of their own length; null or empty ones take no part; of rows with the
    same vec_id one counts.

    Vectors lie in shards, and each shard answers blocks of queries by itself:
    see ``best_of_shard``.  The shards' bests are then merged.
    """
    rows = vectors.where(F.size("vector") > 0).select(
        "vec_id", "vector", F.size("vector").alias("length"), queries.alias("asks")
    )
    n = max(1, rows.count())

    def packed(df: DataFrame, size: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // size)))
        lists = F.sort_array(F.collect_list(F.struct("vec_id", "vector")))
        return (
            df.groupBy("length", part.alias(name))
            .agg(lists.alias("l"))
            .select("length", name, F.col("l.vec_id").alias(f"{name}_ids"), F.flatten("l.vector").alias(f"{name}_values"))
        )

    shards = packed(rows, SHARD_ROWS, "shard")
    asked = packed(rows.where("asks"), QUERY_ROWS * 20, "block").withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(-(-n // SHARD_ROWS) - 1).cast("long")))
    )

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block_ids, block, shard_ids, shard = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in range(4)
                )
                ids, first = np.unique(shard_ids, return_index=True)
                asking, first_asking = np.unique(block_ids, return_index=True)
                found = best_of_shard(
                    asking, block.reshape(len(block_ids), -1)[first_asking],
                    ids, shard.reshape(len(shard_ids), -1)[first], k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(shards, ["length", "shard"])
        .select("block_ids", "block_values", "shard_ids", "shard_values")
        .repartition(F.xxhash64("block_ids", "shard_ids"))
        .mapInArrow(answers, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's ``k`` best vectors of a shard with ascending ids.

    The shard's components are its postings, and a query's terms are bounded by
    the most that any vector of the shard can gain from them.  A first few
    vectors set the score to beat.  The terms with the smallest bounds, which
    together with nothing else could not beat it, are not essential: the others'
    postings are traversed, and the remaining ones are looked up only for
    vectors that can still reach the top.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if bound < 2**53 else np.int64
    postings = np.ascontiguousarray(vectors.T, dtype=exact)
    high, low = postings.max(axis=1), postings.min(axis=1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries.astype(exact), strict=True):
        bounds = np.maximum(query * high, query * low)
        order = np.argsort(bounds, kind="stable")
        first = query @ postings[:, : 8 * k]
        first = first[ids[: 8 * k] != query_id]
        least = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else None
        if least is None:
            essential, rest = order, order[:0]
        else:
            split = int(np.searchsorted(np.cumsum(np.maximum(bounds[order], 0)), least))
            essential, rest = order[split:], order[:split]
        scores = query[essential] @ postings[essential]
        alive = ids != query_id
        if least is not None:
            alive &= scores + bounds[rest].sum() >= least
        alive = np.flatnonzero(alive)
        scores = scores[alive]
        for part in np.array_split(rest[::-1], max(1, len(rest) // 8)):
            rest = rest[: len(rest) - len(part)]
            scores = scores + query[part] @ postings[np.ix_(part, alive)]
            if least is not None:
                keep = scores + bounds[rest].sum() >= least
                alive, scores = alive[keep], scores[keep]
        top = np.lexsort((ids[alive], -scores))[:k]
        out.append((np.full(len(top), query_id), ids[alive][top], scores[top].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))
