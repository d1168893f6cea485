"""Score texts for quality with Naive Bayes support vectors.

A text is the set of its four-byte sequences, hashed to a fixed number of
features.  Each feature is scaled by the log of how much more often good texts
have it than poor ones, and a linear hinge-loss model is fitted to these values
by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix, text_blocks

FEATURE_BITS = 18
NGRAM_BYTES = 4


def feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed features of each text; shorter texts than one n-gram have none."""
    for _, data, ends in text_blocks(texts):
        grams = np.zeros(len(data), np.uint64)
        for k in range(NGRAM_BYTES):
            grams[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
        hashed = (mix(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        seen = np.zeros(1 << FEATURE_BITS, bool)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = hashed[a : max(a, b - NGRAM_BYTES + 1)]
            if len(own) < 50_000:
                yield np.unique(own)
            else:
                seen[own] = True
                yield np.flatnonzero(seen)
                seen[:] = False


@dataclass
class QualityModel:
    """Weight per feature, and the margin's offset and scale on the way to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum(dtype=np.float64) / max(len(features), 1) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def fit(features: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit the model; a tenth of the texts is kept back to turn margins into probabilities.

    With texts of one class only, or none, every text scores that class's
    smoothed share.
    """
    good = np.asarray(good, bool)
    size = 1 << FEATURE_BITS
    prior = (good.sum() + 1) / (len(good) + 2)
    if good.all() or not good.any():
        return QualityModel(np.zeros(size, np.float32), 0.0, float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(11)
    order = rng.permutation(len(features))
    kept_back, train = order[: len(order) // 10], order[len(order) // 10 :]

    counts = np.ones((2, size))
    for i in train:
        counts[int(good[i])][features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    squared = ratio**2

    # v holds weight times ratio, so that a margin is a sum over the text's features.
    v = np.zeros(size)
    alpha = np.zeros(len(features))
    norms = {i: len(features[i]) ** 0.5 or 1.0 for i in order}
    curve = {i: squared[features[i]].sum() / norms[i] ** 2 for i in train}
    for _ in range(epochs):
        for i in rng.permutation(train):
            if curve[i] <= 0:
                continue
            sign = 1.0 if good[i] else -1.0
            gradient = sign * v[features[i]].sum() / norms[i] - 1
            new = min(max(alpha[i] - gradient / curve[i], 0.0), cost)
            if new != alpha[i]:
                v[features[i]] += (new - alpha[i]) * sign / norms[i] * squared[features[i]]
                alpha[i] = new
    calibrate = kept_back if len(set(good[kept_back])) == 2 else order
    margins = np.array([v[features[i]].sum() / norms[i] for i in calibrate])
    return QualityModel(v.astype(np.float32), *_logistic(margins, good[calibrate]))


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps."""
    # Softened targets keep the curve finite when the margins part the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -500, 500)))
        hessian = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, x @ (target - p)), -5, 5)
    return float(w[0]), float(w[1])


def fit_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = 12_000
) -> QualityModel:
    """Fit on labelled documents (doc_id, quality 0 or 1), at most about ``sample_rows``.

    The sample is the rows with the smallest hashes of doc_id, read whole.
    Rows without a label, a text or a document are left out.
    """
    sample = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(sample_rows)
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.astype("<i4").tobytes() for x in feature_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary())], names=["quality", "features"]
            )

    rows = (
        documents.where(F.col(text).isNotNull())
        .select("doc_id", text)
        .join(F.broadcast(sample), "doc_id")  # at most sample_rows small rows
        .select("quality", text)
        .mapInArrow(featured, "quality int, features binary")
        .toArrow()
    )
    features = [np.frombuffer(x.as_buffer(), "<i4") for c in rows["features"].chunks for x in c]
    return fit(features, rows["quality"].to_numpy() == 1)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is good, from its whole content; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(x) for x in feature_sets(texts)], pa.float64())

    return score(text)
