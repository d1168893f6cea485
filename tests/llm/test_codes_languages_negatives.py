"""Vector codes, language prediction and hard negatives against plain versions.

All vectors and texts here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hn
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.languages import PIECE, UNKNOWN, fit_languages, predict_language
from tidemark.llm.vector_codes import encode, fit_codebooks, nearest_entries

ODD = [(900, None), (901, []), (902, [None] + [1] * 7), (903, [1, 2, 3]), (None, [1] * 8)]


def test_nearest_entry_with_ties():
    rng = np.random.default_rng(3)
    for width in (1, 3, 8):
        parts, entries = rng.integers(-9, 9, (500, width)), rng.integers(-9, 9, (16, width))
        entries[9] = entries[2]
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        number, distance = nearest_entries(parts, entries)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.mark.parametrize("width", [8, 11])
def test_codebooks_match_plain_rounds(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-300, 300, (240, width))
    vectors[100:120] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(i, v, "clash") for i, v in ODD]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, codes string")
    books = fit_codebooks(table, parts=4, entries=6, rounds=3)
    parts = np.array_split(vectors, 4, axis=1)
    plain = [part[:6].copy() for part in parts]
    for _ in range(3):
        for part, book in zip(parts, plain, strict=True):
            nearest = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(nearest):
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
    assert all((a == b).all() for a, b in zip(books, plain, strict=True))
    coded = {r.vec_id: r.coded for r in table.select("vec_id", encode(books, F.col("vector")).alias("coded")).collect()}
    assert all(coded[i] is None for i, _ in ODD if i is not None)
    for i, vector in enumerate(vectors):
        entries = np.concatenate([book[code] for book, code in zip(plain, coded[i].codes, strict=True)])
        assert coded[i].error == ((vector - entries) ** 2).sum()
    nothing = fit_codebooks(table.where("false"))
    assert nothing == [] and table.select(encode(nothing, F.col("vector")).alias("c")).where("c is not null").isEmpty()


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(9)
    words = {"nl": "het water stijgt bij een haven dorp".split(), "sv": "vattnet höjs vid en hamn och ön".split()}
    rows = [(i, " ".join(rng.choice(words[name], 12)), name) for i in range(400) for name in [["nl", "sv"][i % 2]]]
    rows += [(900, None, "nl"), (901, "", "sv"), (902, "12 -- !", "nl"), (903, "hamn", None)]
    long = "12 " * PIECE + "VATTNET  höjs\nvid "  # letters only after the first piece
    rows.append((904, long, None))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, score string")
    model = fit_languages(table.where("doc_id % 4 < 2"))
    found = {r.doc_id: r.f for r in table.select("doc_id", predict_language(model, F.col("text")).alias("f")).collect()}
    assert all(found[i].language == name for i, _, name in rows[:400])
    assert all(found[i].language == UNKNOWN and found[i].score == 0 for i in (900, 901, 902))
    assert found[903].language == found[904].language == "sv"
    assert all(0 <= f.score <= 1 for f in found.values())
    untaught = fit_languages(table.where("false"))
    assert {r[0] for r in table.select(predict_language(untaught, F.col("text")).language).collect()} == {UNKNOWN}


def plain_negatives(rows, every):
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            found += [(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fits)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 400)  # several shards, each with a tree of several levels
    rng = np.random.default_rng(12)
    centres = rng.integers(-40, 40, (12, 10))
    rows = [(i, i % 3, (centres[i % 12 if i % 5 else 0] + rng.integers(-9, 9, 10)).tolist()) for i in range(1200)]
    rows += [(1200 + i, (i + 1) % 3, rows[i][2]) for i in range(50)]  # equal scores
    odd = [(i, 1, v) for i, v in ODD] + [(910, None, [1] * 10), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, vector array<long>, rank string")
    found = hard_negatives(table, F.col("vec_id") % 40 == 0)
    expected = plain_negatives(rows, 40)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300
    assert hard_negatives(table.where("false"), F.lit(True)).isEmpty()
    assert hard_negatives(table, F.lit(False)).isEmpty()
