"""Find hard negatives: rows of another label that score nearly as high as a positive.

All rows lie in shards of bounded size, and every shard answers blocks of anchors
by itself from an R-tree.  The tree is packed by sorting the rows into tiles,
by label first and then by one component after another.  The smallest box
around a tile bounds the inner product of every row in it with an anchor from
both sides, so whole tiles are passed over when they lie outside the window of
scores asked for, or below the last of the best rows found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

SHARD_ROWS = 8192
ANCHOR_ROWS = 512
LEAF_ROWS = 64
FANOUT = 16

_ANY_SCORE = (-(1 << 62), 1 << 62)


def packed_order(labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row order that puts neighbouring rows into the same tile of LEAF_ROWS rows.

    Rows are sorted by label and cut into slabs, the slabs by the component that
    varies most, and so on, until each slab is a tile.
    """
    varied = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")
    keys = [labels, *vectors.T[varied]]

    def tiled(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        if len(rows) <= LEAF_ROWS or depth == len(keys):
            return [rows]
        rows = rows[np.argsort(keys[depth][rows], kind="stable")]
        tiles = -(-len(rows) // LEAF_ROWS)
        slabs = min(tiles, 4 if depth else 16)
        size = -(-tiles // slabs) * LEAF_ROWS
        return [tile for at in range(0, len(rows), size) for tile in tiled(rows[at : at + size], depth + 1)]

    return np.concatenate(tiled(np.arange(len(labels)), 0))


class Tree:
    """An R-tree over the rows of one shard."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = packed_order(labels, vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        boxes = (self.labels, self.labels, self.vectors, self.vectors)
        size = LEAF_ROWS
        self.levels = []  # from the tiles up to one root: least and greatest label and components
        while True:
            starts = np.arange(0, len(boxes[0]), size)
            ways = (np.minimum, np.maximum, np.minimum, np.maximum)
            boxes = tuple(way.reduceat(box, starts) for way, box in zip(ways, boxes, strict=True))
            self.levels.append(boxes)
            size = FANOUT
            if len(starts) == 1:
                break

    def _bounds(self, level: int, nodes: slice, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a row of each box can have."""
        _, _, low, high = (box[nodes] for box in self.levels[level])
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return low @ up + high @ down, high @ up + low @ down

    def best(
        self, own_id: int, own_label: int, anchor: np.ndarray, same_label: bool, windows: list[tuple[int, int]], k: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores, its ``k`` best rows as (score, id), ties to smaller ids.

        Boxes are opened by their greatest possible score, the highest first.  One
        that could only equal the k-th best is still opened: its id may be smaller.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]  # the score to reach, for each window
        root = len(self.levels) - 1
        queue = [(-np.inf, root, 0, -np.inf)]
        while queue:
            bound, level, node, lowest = heapq.heappop(queue)
            if -bound < min(least):
                break
            if not any(-bound >= a and lowest <= high for a, (_, high) in zip(least, windows, strict=True)):
                continue
            if level:
                inner = slice(node * FANOUT, (node + 1) * FANOUT)
                first, last = (box[inner] for box in self.levels[level - 1][:2])
                wanted = (first <= own_label) & (own_label <= last) if same_label else (first != own_label) | (last != own_label)
                lowest_of, highest_of = self._bounds(level - 1, inner, anchor)
                for i in np.flatnonzero(wanted & (highest_of >= min(least))).tolist():
                    heapq.heappush(queue, (-highest_of[i], level - 1, inner.start + i, lowest_of[i]))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            wanted = ((self.labels[rows] == own_label) == same_label) & (ids != own_id)
            for w, (_, high) in enumerate(windows):
                hits = np.flatnonzero(wanted & (scores >= least[w]) & (scores <= high))
                if len(hits):
                    rows_found = found[w] + [(int(scores[i]), int(ids[i])) for i in hits]
                    found[w] = sorted(rows_found, key=lambda row: (-row[0], row[1]))[:k]
                    if len(found[w]) == k:
                        least[w] = found[w][-1][0]
        return found


def _answers(same_label: bool, k: int):
    """Each anchor's best rows of a shard, for every window of scores that it asks for."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                anchors, shard = batch.column(0)[i].values, batch.column(1)[i].values
                ids, labels = (shard.field(c).to_numpy() for c in ("vec_id", "label"))
                vectors = shard.field("vector").flatten().to_numpy().reshape(len(ids), -1)
                asking = anchors.field("vector").flatten().to_numpy().reshape(len(anchors), -1)
                largest = float(np.abs(vectors).max()) * float(np.abs(asking).max()) * vectors.shape[1]
                exact = np.float64 if largest < 2**53 else np.int64
                tree = Tree(ids, labels, vectors.astype(exact))
                rows: list[tuple[int, int, int, int, int]] = []
                for anchor_id, label, vector, windows in zip(
                    anchors.field("vec_id").to_pylist(),
                    anchors.field("label").to_pylist(),
                    asking.astype(exact),
                    anchors.field("windows").to_pylist(),
                    strict=True,
                ):
                    bounds = [(w["low"], w["high"]) for w in windows]
                    best = tree.best(anchor_id, label, vector, same_label, bounds, k)
                    for window, found in zip(bounds, best, strict=True):
                        rows += [(anchor_id, *window, other, score) for score, other in found]
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "low", "high", "vec_id", "score"]
                )

    return answers


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """Hard negatives for the best positives of every anchor.

    ``rows`` has vec_id, label and an array<long> ``vector``; ``anchors`` says
    which rows are anchors.  Scores are inner products with the anchor; higher
    ones come first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each of them come the first
    ``negatives`` rows of other labels whose score is between ``least`` and
    ``most`` hundredths of the positive's: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null vec_id or label, and vectors that are null, empty or hold a
    null, take no part.  Vectors meet only those of their own length.  Of rows
    with the same vec_id one counts.  A positive with a negative score has no
    negatives, as its window is empty.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
    whole = ~F.exists("vector", lambda x: x.isNull())
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", anchors.alias("asks")))
    rows = rows.where(usable & whole).groupBy("vec_id").agg(one.alias("row"))
    rows = written(rows.select("vec_id", "row.*", F.size("row.vector").alias("length")), "labelled-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in ((n_rows, SHARD_ROWS), (n_anchors, ANCHOR_ROWS)))

    def packed(table: DataFrame, parts: int, name: str, *more: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        members = F.collect_list(F.struct("vec_id", "label", "vector", *more)).alias(name)
        return table.groupBy("length", part.alias("part")).agg(members)

    stored = written(packed(rows, shards, "shard"), "vector-shards")

    def search(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        return (
            packed(asking, blocks, "anchors", "windows")
            .withColumn("part", every_shard)
            .join(stored, ["length", "part"])
            .select("anchors", "shard")
            .repartition(F.xxhash64("anchors.vec_id", "shard.vec_id"))
            .mapInArrow(_answers(same_label, k), "anchor_id long, low long, high long, vec_id long, score long")
        )

    low, high = (F.lit(bound).cast("long") for bound in _ANY_SCORE)
    asking = rows.where("asks").withColumn("windows", F.array(F.struct(low.alias("low"), high.alias("high"))))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positive = written(
        search(asking, True, positives)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumn("low", F.ceil(F.col("positive_score") * least / F.lit(100)).cast("long"))
        .withColumn("high", F.floor(F.col("positive_score") * most / F.lit(100)).cast("long")),
        "positives",
    )
    windows = positive.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.struct("low", "high")).alias("windows")  # at most one for each positive
    )
    found = search(rows.where("asks").join(windows, "vec_id"), False, negatives)
    nearest = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= negatives)
    return positive.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
