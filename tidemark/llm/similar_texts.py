"""Join texts whose word n-gram sets are alike (Jaccard similarity), exactly.

The global order of n-grams is cut into fragments.  Every fragment counts in how
many texts its n-grams occur, so that texts made up of n-grams of their own drop
out early; the others meet by their rarest n-grams.  Common n-grams of texts that
met are counted block by block, for all pairs of two blocks in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import block_pairs
from tidemark.llm.components import connected_components, local_roots
from tidemark.llm.hashing import shingle_sets
from tidemark.llm.sharing import FRAGMENT_VALUES, shared_values
from tidemark.llm.tables import written

BLOCK_TEXTS = 512  # texts of a large group compared at once
COUNTED_GRAMS = 4096  # distinct n-grams whose common occurrences are counted at once


def similar_texts(
    documents: DataFrame, text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more.

    A text's set holds its distinct sequences of ``words`` words, A-Z lower-cased;
    fewer words are one sequence.  Returns doc_id, n_shingles (size of the set)
    and component_id, the smallest doc_id reachable by links, itself included.

    Null texts and those without words have empty sets and link with nothing.
    Equal sets are compared once.  Rows without a doc_id give none; other columns
    are ignored; an empty table gives no rows.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    sets = written(texts.mapInArrow(_signed(words), "doc_id long, n long, signature binary"), "shingle-sets")
    classes = sets.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"))
    total = sets.agg(F.sum("n")).first()[0] or 0

    alive = _sharing(texts, words, percent, fragments=-(-total // FRAGMENT_VALUES) or 1)
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    alive = written(alive.join(firsts, "doc_id", "left_semi"), "sharing-texts")

    met = alive.select("doc_id", F.explode("prefix").alias("gram"))
    least = met.groupBy("gram").agg(F.min("doc_id").alias("b"), F.count("*").alias("texts")).where("texts > 1")
    meetings = met.join(least, "gram").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    families = connected_components(meetings).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = alive.select("doc_id", "n", "grams").join(families, "doc_id")
    links = (
        block_pairs(members, ["family"], "doc_id", BLOCK_TEXTS)
        .groupBy("family", "meets")
        .applyInArrow(_linked(percent), "a long, b long")
    )
    components = connected_components(written(links, "text-links"))
    found = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "signature", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(found, "signature", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _signed(words: int):
    """Size and fingerprint of every text's set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures = [], []
            for grams in shingle_sets(batch.column(1), words):
                sizes.append(len(grams))
                signatures.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n", "signature"],
            )

    return signed


def _sharing(texts: DataFrame, words: int, percent: int, fragments: int) -> DataFrame:
    """Texts that share enough n-grams with others to link with any.

    Returns doc_id, n, grams (its n-grams that other texts have too, rarest
    first, as raw 64-bit integers) and prefix, those of which a text it links
    with must have one: it can miss at most 100 - percent in a hundred.
    """

    def gather(ids: np.ndarray, sizes: np.ndarray, grams: np.ndarray, ends: np.ndarray) -> pa.Table:
        shared = np.diff(ends)
        prefix = sizes - -(-percent * sizes // 100) + 1 - (sizes - shared)
        alive = np.flatnonzero((prefix > 0) & (shared > 0))
        return pa.table(
            {
                "doc_id": ids[alive],
                "n": sizes[alive],
                "grams": pa.array([grams[ends[i] : ends[i + 1]].tobytes() for i in alive], pa.binary()),
                "prefix": pa.array([grams[ends[i] : ends[i] + prefix[i]] for i in alive], pa.list_(pa.int64())),
            }
        )

    return shared_values(
        texts,
        lambda column: ((grams, grams.tobytes()) for grams in shingle_sets(column, words)),
        fragments,
        gather,
        "doc_id long, n long, grams binary, prefix array<long>",
    )


def _linked(percent: int):
    """Links among the texts of one or two blocks, as ties to the first of each component."""

    def linked(table: pa.Table) -> pa.Table:
        ids, sizes = table["doc_id"].to_numpy(), table["n"].to_numpy()
        sets = [np.frombuffer(g.as_buffer(), "<i8") for g in table["grams"]]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, place, having = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        kept = having[place] > 1
        place, owner = (np.cumsum(having > 1) - 1)[place[kept]], owner[kept]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, COUNTED_GRAMS):
            a, b = np.searchsorted(place, [first, first + COUNTED_GRAMS])
            has = np.zeros((len(ids), min(COUNTED_GRAMS, int(place[-1]) + 1 - first)), np.float32)
            has[owner[a:b], place[a:b] - first] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(alike, False)
        roots = local_roots(alike)
        tied = roots != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[roots[tied]]})

    return linked
