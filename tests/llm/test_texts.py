"""Near-duplicate texts, repeated passages and packing against plain Python on small rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_repeated_passages
from tidemark.llm import repeats
from tidemark.llm.byte_bpe import PATTERN, decode, encode, load_ranks
from tidemark.llm.packing import hilbert_keys, pack_documents
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.similar_texts import similar_texts
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.token_files import decode_words, encode_words, read_token_table, write_token_table
from tidemark.llm.token_ids import TextEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 300))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    for i in range(12):
        texts.append(texts[i])
        near = texts[12].split()
        near[rng.randrange(len(near))] = "Ünlike"
        texts.append(" ".join(near).upper() if i % 2 else " ".join(near))
        texts.append(f"{texts[20 + i]} {passage} {texts[40 + i]}")
    texts += [None, "", "   ", "one", "ONE", "two words", "é" * 40, "é" * 41, "a" * 3000, "a" * 2999, "x\ty\nz " * 500]
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "extra") for i, text in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def test_similar_texts_match_all_pairs(documents):
    sets = {}
    for i, text in made_up_texts():
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        grams = [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))]
        sets[i] = set(grams) if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a] = component[b]
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(documents).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 20


def test_repeated_passages_match_every_window(documents):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(made_up_texts(), key=lambda row: row[0]):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, window in enumerate(windows) if window in seen for n in range(50)}
        seen.update(windows)
        expected[i] = (
            len(data),
            len(gone),
            sum(k - 1 not in gone for k in gone),
            bytes(byte for k, byte in enumerate(data) if k not in gone),
        )
    rows = remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


@pytest.mark.parametrize("chunk, sorted_bytes", [(1 << 20, 200_000), (3000, 400), (200, 100)])
def test_spans_are_the_same_in_small_chunks(monkeypatch, chunk, sorted_bytes):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abc \0", k=rng.randrange(40, 300))) for _ in range(12)] + ["a" * 400]
    texts = ["".join(rng.choices("xyz", k=9)).join(rng.choices(passages, k=4)).encode() for _ in range(150)]
    batch = pa.record_batch([pa.array(range(150)), pa.array(texts), pa.array([b""] * 150)], names=["id", "text", "shared"])
    every = np.unique(np.concatenate([values for values, _ in repeats._values(batch.column(1))]))
    batch = batch.set_column(2, "shared", pa.array([every.tobytes()] * 150))
    table = pa.Table.from_batches(repeats._cut_out(1)(iter([batch])))
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    found: dict[int, set[int]] = {i: set() for i in range(150)}
    for row in repeats._repeated(table).to_pylist():
        for start, end in np.frombuffer(row["spans"], repeats._SPAN).tolist():
            found[row["doc_id"]].update(range(start, end))
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        windows = [text[k : k + 50] for k in range(len(text) - 49)]
        assert found[i] == {k + n for k, window in enumerate(windows) if window in seen for n in range(50)}
        seen.update(windows)


def test_cuts_take_whole_characters_and_no_others(spark):
    # Made up for the test: the outer characters differ from the first text's in one of their two bytes.
    passage = "A passage that stands in both of these texts, word for word."
    rows = [(1, f"é{passage}é"), (2, f"lost \ufffd before ʩ{passage}è after \ufffd")]
    left = drop_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert dict(left.collect()) == {1: rows[0][1], 2: "lost \ufffd before  after \ufffd"}


def test_columns_with_clashing_names_stay(spark):
    names = ["spans", "_spans", "rest", "doc_ids", "n_bytes"]
    rows = [(i, "words enough for a window of fifty bytes, in each of them", *names) for i in range(2)]
    left = remove_repeats(spark.createDataFrame(rows, ["doc_id", "text", *names])).collect()
    assert all([r[name] for name in names[:-1]] == names[:-1] for r in left)
    assert sorted(r.n_removed for r in left) == [0, len(rows[0][1])]


def test_empty_table(spark, documents):
    none = documents.where("false")
    assert similar_texts(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert pack_documents(none, VOCABULARY).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        text = bytes(rng.choices(range(rng.choice([1, 2, 4])), k=rng.randrange(50)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def library_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_library_with_recent_characters_and_a_full_cache(monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_ids.CACHED_STRETCHES", 50)
    monkeypatch.setattr("tidemark.llm.token_ids.CACHED_WORDS", 50)
    monkeypatch.setattr("tidemark.llm.token_ids._TEXT_AT_ONCE", 2000)
    texts = [*(text for _, text in made_up_texts()), "H\u209d x\u209dy it's", "\u209d", "ΟΔΟΣ e\u0301 İ"]
    for text, ids in zip(texts, TextEncoder(VOCABULARY).encode(texts, 1), strict=True):
        assert ids.tolist() == [*library_ids(text), 1]


def test_packed_pieces_hold_every_token_once(documents):
    pieces = pack_documents(documents, VOCABULARY, length=256).collect()
    by_doc: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for i, text in made_up_texts():
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids(text), 2]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1].bit_count() == 1 and ends[-1] <= 256


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_table_round_trip(spark, documents, tmp_path):
    write_token_table(documents, str(tmp_path / "ids"), VOCABULARY, end_id=1)
    rows = read_token_table(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    before = 0
    for row, (i, text) in zip(rows, sorted(made_up_texts(), key=lambda row: row[0]), strict=True):
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert (row.doc_id, row.start, row.n_tokens, ids) == (i, before, len(ids), [*library_ids(text), 1])
        before += len(ids)


def test_words_hold_any_integers():
    rng = np.random.default_rng(2)
    for n in range(200):
        values = rng.integers(0, 1 << 64, n, dtype=np.uint64) >> rng.integers(0, 64, n, dtype=np.uint64)
        if n % 3 == 0:
            values[rng.random(n) < 0.9] = 0
        assert (decode_words(encode_words(values), n) == values).all()


@pytest.mark.parametrize("known_words", [1 << 17, 3])
def test_byte_bpe_matches_tiktoken(spark, monkeypatch, known_words):
    import tiktoken
    from pyspark.sql import functions as F

    monkeypatch.setattr("tidemark.llm.byte_bpe.KNOWN_WORDS", known_words)
    ranks = load_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    texts = [text for _, text in made_up_texts()]
    rng = random.Random(3)  # one unbroken word, made up for the test
    texts += ["".join(rng.choices("etaoinshrdlué", k=10_000))] * 2
    texts += ["It's 12 o'clock…  \n\n ok ?", "日本語 🙂🙂", "<|endoftext|>"]
    rows = encode(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
    assert encode(rows.where("false"), ranks).count() == 0
    for row in rows.withColumn("back", decode(F.col("ids"), ranks)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert hashlib.sha256(row.back).digest() == hashlib.sha256((row.text or "").encode()).digest()


def test_byte_bpe_takes_texts_as_they_come_and_ends_on_long_words(spark, capsys):
    import tiktoken

    ranks = load_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join(random.Random(5).choices("etaoinshrdlué", k=200_000))  # made up for the test
    rows = encode(spark.createDataFrame([(word,)], "text string"), ranks)
    rows.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows.first().ids == library.encode_ordinary(word)


def test_stretches_of_a_block_travel_together_and_spread_evenly():
    texts = pa.array([" ".join(f"{n * k % 9973}" for n in range(3000)) for k in (7, 11)])
    shared = [values.tobytes() for values, _ in repeats._values(texts)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts, pa.array(shared, pa.binary())], names=["doc_id", "text", "shared"])
    (sent,) = repeats._cut_out(500)(iter([batch]))
    parts = sent["part"].to_pylist()
    assert len(set(parts)) == len(parts) > 400
    assert sum(len(np.frombuffer(x, "<u4")) for x in sent["which"].to_pylist()) > 1000
