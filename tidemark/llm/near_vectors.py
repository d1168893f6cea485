"""Find near-duplicate vectors through binary codes.

Iterative quantisation turns the principal axes of the data so that the signs
of the turned coordinates make balanced codes that differ in few bits when
vectors point the same way.  Several tables, each keyed by some of the code's
bits, retrieve candidates; the vectors themselves decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import block_pairs
from tidemark.llm.components import connected_components, local_roots
from tidemark.llm.search import whole
from tidemark.llm.tables import written

SAMPLE_ROWS = 10_000  # vectors that the rotation is learnt from
BUCKET_ROWS = 32  # aimed at: the more rows, the more bits a table's key takes
BLOCK_ROWS = 1024  # vectors compared at once in a large bucket
MISSED = 0.02  # share of links at the very threshold that all tables may miss


@dataclass
class Quantiser:
    """Centre and turned principal axes; a code bit is the sign along one axis."""

    centre: np.ndarray
    axes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.axes > 0


def fit_quantiser(vectors: np.ndarray, rounds: int = 50) -> Quantiser:
    """Learn the rotation by turns: codes for the axes, then the best axes for the codes."""
    centre = vectors.mean(axis=0)
    _, axes = np.linalg.eigh((vectors - centre).T @ (vectors - centre))
    projected = (vectors - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal(2 * (len(axes),)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return Quantiser(centre, axes @ turn)


def threshold_agreement(quantiser: Quantiser, unit: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each code bit agrees, for pairs of vectors right at the threshold.

    Every vector of length one in ``unit`` is paired with one turned towards
    another of them until their cosine is ``similarity``.  Measured on codes, this
    holds for vectors with a common direction too: centring takes that away and
    leaves wider angles.
    """
    rng = np.random.default_rng(7)
    # The noise gives a direction to vectors that are paired with their like.
    towards = unit[rng.permutation(len(unit))] + 1e-6 * rng.standard_normal(unit.shape)
    towards -= (towards * unit).sum(axis=1, keepdims=True) * unit
    towards /= np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), np.finfo(float).tiny)
    turned = similarity * unit + np.sqrt(max(0.0, 1 - similarity**2)) * towards
    return quantiser.bits(unit) == quantiser.bits(turned)


def table_bits(agree: np.ndarray, rows: int) -> np.ndarray:
    """The code bits that key each table (one row per table).

    ``agree`` tells for pairs at the threshold which bits are equal.  Each width of
    key gets as many tables as it takes for all but ``MISSED`` of the pairs to meet,
    and the cheapest width is taken.  Without any bits, all vectors meet in one table.
    """
    length = agree.shape[1]
    widest = min(length, 32, max(6, int(np.ceil(np.log2(max(rows, 2) / BUCKET_ROWS)))))

    def cost(tables: int, width: int) -> float:
        """Vectors are copied to each table with all their keys, and compared in its buckets."""
        return tables * (length + tables) * (BUCKET_ROWS + rows / 2**width)

    best, least = np.zeros((1, 0), np.int64), cost(1, 0)
    for width in range(1, widest + 1):
        rng = np.random.default_rng(3)
        cuts: list[np.ndarray] = []
        apart = agree
        while len(apart) > MISSED * len(agree) and cost(len(cuts) + 1, width) < least:
            if len(cuts) % (length // width) == 0:
                order = rng.permutation(length)
            first = len(cuts) % (length // width) * width
            cuts.append(order[first : first + width])
            apart = apart[~apart[:, cuts[-1]].all(axis=1)]
        if len(apart) <= MISSED * len(agree):
            best, least = np.array(cuts), cost(len(cuts), width)
    return best


def near_vectors(
    vectors: DataFrame, similarity: float = 0.93, vector: str = "embedding", group: str = "label"
) -> DataFrame:
    """Links between vectors of equal ``group`` whose cosine is ``similarity`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (the one to
    keep of each component).  No link below the threshold is reported; about
    ``MISSED`` of those right at it may be missed, fewer above it.

    Vectors that are null, zero or not finite, or have no group, link with
    nothing.  Equal vectors are compared once and linked with each other.
    Vectors of different lengths never link.  Repeated rows with one vec_id give
    one row.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", F.col(group).alias("kind"), F.col(vector).alias("vector"))
    usable = whole(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("kind").isNotNull()
    # Adding zero turns -0.0 into 0.0, so that equal vectors are one class.
    plain = F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))
    members = written(
        rows.where(usable).select("vec_id", "kind", plain.alias("vector")).dropDuplicates(["vec_id"]), "vectors"
    )
    classes = written(
        members.groupBy("kind", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vector-classes",
    )
    parts = [
        _links_of_length(classes.where(F.size("vector") == n), n, similarity)
        for (n,) in classes.select(F.size("vector")).distinct().collect()  # the vectors' lengths
    ]
    every = rows.select("vec_id").distinct()
    if not parts:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = written(found, "vector-links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_class = (
        classes.join(linked, "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "kind",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    answers = members.join(of_class, ["kind", "vector"]).select("vec_id", "n_links", "component_id")
    return every.join(answers, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _links_of_length(classes: DataFrame, length: int, similarity: float) -> DataFrame:
    """Per class and place where it met others: links found there (copies counted) and a root."""
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    learnt = np.concatenate([c.values.to_numpy(zero_copy_only=False) for c in sample.chunks]).reshape(-1, length)
    unit = _unit(learnt)
    quantiser = fit_quantiser(unit)
    most = classes.groupBy("kind").count().agg(F.max("count")).first()[0]
    tables = table_bits(threshold_agreement(quantiser, unit, similarity), most)
    powers = 1 << np.arange(tables.shape[1], dtype=np.int64)

    def keyed(batches):
        for batch in batches:
            matrix = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            keys = quantiser.bits(_unit(matrix))[:, tables] @ powers
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1) * len(tables), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [lists, *batch.columns], names=["keys", *batch.schema.names]
            )

    schema = "keys array<long>, vector array<double>, kind " + dict(classes.dtypes)["kind"] + ", id long, copies long"
    coded = classes.select("vector", "kind", "id", "copies").mapInArrow(keyed, schema)
    tabled = coded.select("*", F.posexplode("keys").alias("place", "key"))
    met = block_pairs(tabled, ["kind", "place", "key"], "id", BLOCK_ROWS)

    def compared(table: pa.Table) -> pa.Table:
        place, meets = table["place"][0].as_py(), table["meets"][0].as_py()
        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        unit = _unit(table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if meets["i"] != meets["j"]:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        for earlier in range(place):  # those pairs have met before
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        some = linked.any(axis=1)
        roots = ids[local_roots(linked)]
        return pa.table({"id": ids[some], "links": (linked @ copies)[some], "root": roots[some]})

    return met.groupBy("kind", "place", "key", "meets").applyInArrow(compared, "id long, links long, root long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by their largest part first, which squares cannot overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
