"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import base64
import contextlib
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, "
    "payload_digest string, block_digest string, record binary"
)

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>|<!doctype[^>]*>")
_TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title")
_BREAKS = re.compile(
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main"
    r"|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
)
_TAG = re.compile(r"<[/a-zA-Z!?][^>]*>")
_LINK = re.compile(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)""")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
_CHUNK = re.compile(rb"(?:\A|\r\n)([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTROL = re.compile(rb"[\0-\x08\x0e-\x1f]")


def parse_block(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, all headers with lower-case names, and body of a WARC record or HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip().lower(), value.strip()) for name, _, value in pairs], body


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC/1.1 record with the given headers, its block's digest and length."""
    lines = [f"{name}: {value}" for name, value in headers if value]
    lines += [f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """A body without its chunk sizes, as far as it has any."""
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        at = size.end() + int(size[1], 16)
        parts.append(data[size.end() : at])
        if at == size.end():  # the last chunk; only trailers follow
            return b"".join(parts)
    return b"".join([*parts, data[at:]])


def inflated(data: bytes, window: int) -> bytes:
    """All that can be read of compressed data before it ends or has a fault."""
    parts = []
    while data:
        reader = zlib.decompressobj(window)
        try:
            parts.append(reader.decompress(data))
        except zlib.error:
            # Byte by byte, what comes before the fault is not lost with it.
            reader = zlib.decompressobj(window)
            with contextlib.suppress(zlib.error):
                for i in range(len(data)):
                    parts.append(reader.decompress(data[i : i + 1]))
            break
        data = reader.unused_data if reader.unused_data.startswith(b"\x1f\x8b") else b""
    return b"".join(parts)


def unpacked(data: bytes, coding: str) -> bytes:
    """The body before a content or transfer coding; one that was stored without it stays as it is."""
    if coding == "chunked":
        return unchunked(data)
    if coding in ("gzip", "x-gzip", "deflate") and data.startswith(b"\x1f\x8b"):
        return inflated(data, 31)
    if coding == "deflate" and _CONTROL.search(data):
        # Some servers leave out the zlib header.
        zlib_header = data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
        return zlib_header and inflated(data, 15) or inflated(data, -15)
    return data


def decoded(headers: list[tuple[str, str]], payload: bytes) -> str:
    """The payload as text: unpacked, in the charset of its header or its first kilobytes."""
    applied = [v for wanted in ("content-encoding", "transfer-encoding") for name, v in headers if name == wanted]
    for coding in reversed(",".join(applied).lower().split(",")):
        payload = unpacked(payload, coding.strip())
    named = _CHARSET.search(dict(headers).get("content-type", "").encode()) or _CHARSET.search(payload[:4096])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Visible text of an HTML page, a line per block, blanks collapsed."""
    page = _TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def derivatives(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one response; none for other records."""
    _, fields, block = parse_block(record)
    source = dict(fields)
    if source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    block = block[: int(length)] if length.isdecimal() else block
    status, http, payload = parse_block(block)
    page = decoded(http, payload)
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    title = _TITLE.search(page)
    fields = [
        ("http-status", status),
        *((f"http-{name}", value) for name, value in http),
        ("source-block-digest", source.get("warc-block-digest", "")),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        *(("outlink", html.unescape(link)) for link in dict.fromkeys(_LINK.findall(page))),
    ]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields if value).encode()
    source_id = source["warc-record-id"]
    rows = []
    for kind, content, body in (
        ("metadata", "application/warc-fields", metadata),
        ("conversion", "text/plain; charset=utf-8", plain_text(page).encode()),
    ):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", source_id),
            ("WARC-Target-URI", source.get("warc-target-uri", "")),
            ("WARC-Date", source.get("warc-date", "")),
            ("WARC-Warcinfo-ID", source.get("warc-warcinfo-id", "")),
            ("WARC-Payload-Digest", payload_digest),
            ("Content-Type", content),
        ]
        rows.append(
            {
                "record_id": record_id,
                "warc_type": kind,
                "refers_to": source_id,
                "target_uri": source.get("warc-target-uri"),
                "payload_digest": payload_digest,
                "block_digest": digest(body),
                "record": build_record(headers, body),
            }
        )
    return rows


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two linked records for every response in the binary column ``record``.

    The metadata record keeps the HTTP headers, title and outgoing links, the
    conversion record the page's text.  Both name their source in
    WARC-Refers-To and repeat its uri, date and payload digest.  Ids follow from
    the source's id, so a repeated run gives the same records.

    Nulls, records of other types and those without an id give no rows; an empty
    page gives an empty text; repeated rows are derived again; other columns are
    ignored.
    """
    fields = [c.split() for c in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.string()) for n, t in fields])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                records = batch.column(0).slice(first, 500).drop_null().to_pylist()
                rows = [row for data in records for row in derivatives(data)]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return responses.select(F.col(record).cast("binary")).mapInArrow(derived, SCHEMA)
