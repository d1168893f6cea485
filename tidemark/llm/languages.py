"""Tell the language of texts by multinomial Naive Bayes over character n-grams.

A text is lower-cased, everything but letters and their marks becomes a space,
and its sequences of one to MOST_CHARACTERS characters are hashed to a fixed
number of features.  The model is a matrix of log-probabilities, one row for
each language, which the tasks get as a broadcast.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix

FEATURE_BITS = 16
MOST_CHARACTERS = 4
PIECE = 1 << 18  # characters worked on at once; longer texts go in several pieces
UNKNOWN = "und"

_SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST_LETTER_PLANE = 0x40000  # no letters are assigned beyond


@cache
def _folded() -> np.ndarray:
    """For every code point: the lower-case letter or mark that it counts as, or a space."""
    table = np.full(_LAST_LETTER_PLANE + 1, _SPACE, np.uint32)
    for point in range(_LAST_LETTER_PLANE):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
        elif unicodedata.category(character)[0] == "M":
            table[point] = point
    return table


@cache
def _letters() -> np.ndarray:
    return np.array([chr(point).isalpha() for point in range(_LAST_LETTER_PLANE)] + [False])


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of some texts: features, each one's text, and whether a text has a letter.

    Every text counts as if it stood between spaces; runs of spaces count as one.
    """
    joined = " " + " ".join(texts) + " "
    points = np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4"), _LAST_LETTER_PLANE)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    owner = np.append(0, np.repeat(np.arange(len(texts)), lengths))
    has_letter = np.zeros(len(texts), bool)
    has_letter[owner[_letters()[points]]] = True
    characters = _folded()[points].astype(np.uint64)
    kept = np.ones(len(points), bool)
    kept[1:] = (characters[1:] != _SPACE) | (characters[:-1] != _SPACE)
    characters, owner = characters[kept], owner[kept]
    features, owners = [], []
    gram = np.zeros(len(characters), np.uint64)
    for n in range(1, MOST_CHARACTERS + 1):
        gram = gram[: len(characters) - n + 1] * _FACTOR + characters[n - 1 :]
        # An n-gram belongs to the text of its last character, and must begin in it or at the space before.
        last = owner[n - 1 :]
        own = last == owner[1 : len(owner) - n + 2] if n > 1 else characters != _SPACE
        features.append((mix(gram[own] + np.uint64(n << 60)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
        owners.append(last[own])
    return np.concatenate(features), np.concatenate(owners), has_letter


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows and texts of about PIECE characters at a time; a long text is cut into several."""
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        for start in range(0, max(len(text), 1), PIECE):
            piece = text[start : start + PIECE]
            if held and size + len(piece) > PIECE:
                yield np.array(rows), held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(piece)
            size += len(piece)
    if held:
        yield np.array(rows), held


@dataclass
class LanguageModel:
    """The learnt languages and a broadcast matrix: language by feature, then its share of the texts."""

    languages: list[str]
    log_probabilities: Broadcast | None


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the features of all texts by language and turn them into log-probabilities.

    Rows without a language or a text, and texts without a letter, teach nothing.
    Tasks add up their own counts first; what reaches the driver is at most one
    number for each feature and language.  Without any row to learn from, the
    model knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for rows, texts in _pieces(batch.column(1)):
                features, owner, has_letter = text_features(texts)
                own = np.array([names[row] for row in rows], object)
                for name in set(own[has_letter]):
                    total = counts.setdefault(name, np.zeros((1 << FEATURE_BITS) + 1, np.int64))
                    chosen = has_letter & (own == name)
                    total[:-1] += np.bincount(features[chosen[owner]], minlength=1 << FEATURE_BITS)
                    total[-1] += np.count_nonzero(chosen)
        for name, total in counts.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "feature", "n"])

    rows = (
        documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
        .select(F.col(language).cast("string"), F.col(text).cast("string"))
        .mapInArrow(counted, "language string, feature long, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = rows["language"].to_numpy()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], None)
    counts = np.zeros((len(languages), (1 << FEATURE_BITS) + 1))
    counts[np.searchsorted(languages, names), rows["feature"].to_numpy()] = rows["n"].to_numpy()
    smoothed = counts[:, :-1] + 0.5
    matrix = np.empty(counts.shape, np.float32)
    matrix[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    matrix[:, -1] = np.log(counts[:, -1] / counts[:, -1].sum())
    return LanguageModel(languages, documents.sparkSession.sparkContext.broadcast(matrix))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """The likeliest language of a whole text and its probability: struct<language: string, score: double>.

    Texts that are null or have no letter, and all texts where the model knows no
    language, are UNKNOWN with a score of 0.  Ties go to the first language in
    alphabetical order.
    """
    languages, broadcast = np.array([*model.languages, UNKNOWN], object), model.log_probabilities

    @F.arrow_udf("language string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix = broadcast.value
        for texts in batches:
            likelihood = np.tile(matrix[:, -1].astype(np.float64), (len(texts), 1))
            known = np.zeros(len(texts), bool)
            for rows, pieces in _pieces(texts):
                features, owner, has_letter = text_features(pieces)
                known[rows[has_letter]] = True
                for i, weights in enumerate(matrix):
                    sums = np.bincount(owner, weights[features], len(pieces))
                    np.add.at(likelihood[:, i], rows, sums)
            best = likelihood.argmax(axis=1)
            score = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(languages[np.where(known, best, len(languages) - 1)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                ],
                names=["language", "score"],
            )

    if broadcast is None:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return predicted(text)
