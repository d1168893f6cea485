"""Vector search and near-duplicates, url rules, WARC derivatives and quality scores.

All vectors, urls, pages and texts here are made up for the tests.
"""

import gzip
import zlib

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.near_vectors import near_vectors
from tidemark.llm.quality import fit_quality, quality_score
from tidemark.llm.search import quantised, top_k, whole
from tidemark.llm.urls import judge_urls
from tidemark.llm.warc import build_record, derivatives, derive_records, parse_block


def made_up_vectors() -> list[tuple[int, list[float | None] | None, int | None]]:
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    vectors = [*(centres[i % 30] + 0.1 * rng.standard_normal(24) for i in range(150)), *rng.standard_normal((150, 24))]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    return rows + [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None)]


def test_near_vectors_match_all_pairs(spark):
    rows = made_up_vectors()
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert set(found) == {r[0] for r in rows}
    unit = np.array([r[1] for r in rows[:305]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:305]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    n = linked.sum(axis=1) - 1
    links = np.array([found[r[0]].n_links for r in rows[:305]])
    assert (links <= n).all() and links.sum() >= 0.95 * n.sum() > 300
    assert all(found[r[0]].n_links == 0 and found[r[0]].component_id == r[0] for r in rows[305:])


def test_near_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(8)
    apart = rng.standard_normal((2000, 32))
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    moved = rng.standard_normal((2000, 32))
    moved -= (moved * apart).sum(axis=1, keepdims=True) * apart
    moved /= np.linalg.norm(moved, axis=1, keepdims=True)
    # Half of every squared length is common to all, so pairs at 0.935 have 0.87 without it.
    unit = np.hstack([np.ones((4000, 1)), np.vstack([apart, 0.87 * apart + np.sqrt(1 - 0.87**2) * moved])]) / np.sqrt(2)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(unit)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    every = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert 0.975 * every <= found.agg(F.sum("n_links")).first()[0] <= every


def test_top_k_matches_brute_force(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").where(whole(F.col("embedding")))
    found = top_k(df.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0, k=7)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for i, best in got.items():
        scores = sorted((-int(vectors[i] @ v), j) for j, v in vectors.items() if j != i)[:7]
        assert best == [(j, -s) for s, j in scores]


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "http://WWW.Example.org/en/12?x#y": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "https://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "https://a.com/de": ("a.com", "/de", None, "allow"),
        "https://x.org": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", 1) for u in [*cases, None]], "url string, host string, best int")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)
    assert judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(rows)


def test_warc_derivatives(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>x</script><p>One<p>Two <b>three</b></body>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n{page} é".encode("latin-1")
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>"), ("WARC-Date", "2020-01-01T00:00:00Z"), ("WARC-Payload-Digest", "sha1:KEPT")]
    request = build_record([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:x:2>")], b"GET /")
    records = [build_record(headers, http), request, None, b"", b"junk"]
    rows = {r.warc_type: r for r in derive_records(spark.createDataFrame([(r,) for r in records], "record binary")).collect()}
    assert set(rows) == {"metadata", "conversion"}
    _, fields, text = parse_block(bytes(rows["conversion"].record))
    fields = dict(fields)
    assert fields["warc-refers-to"] == "<urn:x:1>" and fields["warc-payload-digest"] == "sha1:KEPT"
    assert fields["warc-date"] == "2020-01-01T00:00:00Z"
    assert text[: int(fields["content-length"])].decode() == "One\nTwo three é"
    assert b"title: A & B" in bytes(rows["metadata"].record)


def test_warc_packed_bodies_and_repeated_headers():
    # Made up for the test, with bodies cut short or damaged on purpose.
    words = " ".join(str(i * i) for i in range(3000))
    page = f"<head><title>T</title></head><p>{words}</p>".encode()
    packed, raw = gzip.compress(page), zlib.compress(page, wbits=-15)
    damaged = packed[:5000] + bytes(50) + packed[5050:]
    halves = gzip.compress(page[:9000]) + gzip.compress(page[9000:])

    def chunked(body: bytes) -> bytes:
        parts = [body[i : i + 1000] for i in range(0, len(body), 1000)]
        return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"

    def derived(headers: str, body: bytes) -> tuple[str, str]:
        http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
        record = build_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x:1>")], http)
        metadata, text = (parse_block(r["record"])[2].decode() for r in derivatives(record))
        return metadata, text.strip()

    gzipped, deflated, in_chunks = "Content-Encoding: gzip", "Content-Encoding: deflate", "Transfer-Encoding: chunked"
    whole_bodies = [
        (gzipped, packed), (gzipped, halves), (gzipped, page), (deflated, raw), (deflated, zlib.compress(page)),
        (deflated, page), (in_chunks, chunked(page)), (in_chunks, page), (f"{gzipped}\r\n{in_chunks}", chunked(packed)),
    ]
    for headers, body in whole_bodies:
        metadata, text = derived(headers, body)
        assert "title: T\r\n" in metadata and text == words
    for headers, body in [(gzipped, packed[:5000]), (gzipped, damaged), (deflated, raw[:5000]), (in_chunks, chunked(page)[:9000])]:
        metadata, text = derived(headers, body)
        assert "title: T\r\n" in metadata and len(text) > 7000 and words[:7000] in text
    metadata, _ = derived("Set-Cookie: a=1\r\nLink: </x>\r\nSet-Cookie: b=2", page)
    assert "http-set-cookie: a=1\r\n" in metadata and "http-set-cookie: b=2\r\n" in metadata


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    words = ["river", "harbour", "village", "tide", "and", "the", "of", "stone"]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(words, 40))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    model = fit_quality(table, table.where("doc_id % 4 <> 2"))
    scores = table.select("doc_id", "quality", quality_score(model, F.col("text")).alias("score")).collect()
    held_out = [r for r in scores if r.doc_id % 4 == 2 and r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in scores)
    untaught = fit_quality(table, table.where("false"))
    assert {r[0] for r in table.select(quality_score(untaught, F.col("text"))).collect()} == {0.5}
