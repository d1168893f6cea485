"""Remove passages that an earlier document has, to the byte.

A window of WINDOW bytes is known by the smallest hash of the GRAM-byte strings
in it, so equal windows share that value wherever they stand.  Stretches of
windows with one value are kept only if several documents have it, and all
stretches of a value meet in one task.  There identical stretches become one,
and a suffix array puts the equal windows of different ones next to each other
and tells the first document that has them.  Whole copies are known by their md5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix, text_blocks, window_hashes
from tidemark.llm.sharing import shared_values
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.tables import unused_name, written

WINDOW = 50
GRAM = 20
FRAGMENT_BYTES = 8 << 20  # text per fragment of the values
PART_BYTES = 6 << 20  # text per part of the stretches
VALUE_BYTES = 1 << 18  # text whose values are found at once
CHUNK_BYTES = 1 << 20  # text whose windows a task looks at together
SORTED_BYTES = 200_000  # text per suffix array; a value with much more is sorted window by window

_SPAN = np.dtype([("start", "<i8"), ("end", "<i8")])
_EVERYTHING = np.array([(0, 1 << 62)], _SPAN).tobytes()


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest hash, in a block of texts.

    Returns each run's text, first byte (in the block), number of windows and value.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none.astype(np.uint64)
    least = window_hashes(data, GRAM)
    span, target = 1, WINDOW - GRAM + 1
    while span < target:
        step = min(span, target - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.ones(len(least) + 1, bool)  # one more, to end the last run
    inside[-1] = False
    for end in ends[1:-1].tolist():
        inside[max(0, end - WINDOW + 1) : end] = False
    changed = np.ones(len(inside), bool)
    changed[1:-1] = (least[1:] != least[:-1]) | ~inside[:-2]
    changed |= ~inside
    marks = np.flatnonzero(changed)
    lengths = np.diff(marks)
    first = marks[:-1]
    kept = inside[first]
    first = first[kept]
    # The smallest of many hashes is a small number; mixed again, values spread evenly over fragments and parts.
    return np.searchsorted(ends, first, "right") - 1, first, lengths[kept], mix(least[first])


def _values(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
    # Small blocks: every byte takes about 50 bytes of memory while its hashes are compared.
    for _, data, ends in text_blocks(texts, VALUE_BYTES):
        owner, _, _, values = stretches(data, ends)
        cuts = np.searchsorted(owner, np.arange(len(ends)))
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            yield np.unique(values[a:b]), data[ends[i] : ends[i + 1]].tobytes()


def remove_repeats(documents: DataFrame, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Take out every byte that lies in a window which an earlier document also has.

    Texts are UTF-8 bytes; "earlier" means a smaller ``doc_id``, which must be
    unique and not null.  Windows are judged on the input, not on what is left.
    Adds n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes
    that remain) to ``documents``, in place of columns of these names.  With
    ``whole_characters``, a character that loses a byte goes as a whole.

    Null and short texts keep all they have, and so do rows without a doc_id;
    rows with the same doc_id are one document in several parts, with spans
    found in any of them taken from each; an empty table gives no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    ).where("doc_id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = total // FRAGMENT_BYTES + 1

    def gather(ids: np.ndarray, sizes: np.ndarray, values: np.ndarray, ends: np.ndarray) -> pa.Table:
        some = np.flatnonzero(np.diff(ends))
        raw = [values[ends[i] : ends[i + 1]].tobytes() for i in some]
        return pa.table({"doc_id": ids[some], "shared": pa.array(raw, pa.binary())})

    shared = written(
        shared_values(texts, _values, fragments, gather, "doc_id long, shared binary"), "shared-values"
    )
    spans = (
        texts.join(shared, "doc_id")
        .select("doc_id", "text", "shared")
        .mapInArrow(
            _cut_out(total // PART_BYTES + 1),
            "part int, texts binary, lengths binary, keys binary, which binary, docs binary, starts binary",
        )
        .groupBy("part")
        .applyInArrow(_repeated, "doc_id long, spans binary")
    )
    # A copy of an earlier text goes as a whole, if it has a window at all.
    prints = written(texts.where(F.octet_length("text") >= WINDOW).select("doc_id", F.md5("text").alias("print")), "prints")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = prints.join(firsts, "print").where("doc_id <> first_id")
    spans = (
        written(spans, "repeated-spans")
        .union(copies.select("doc_id", F.lit(bytearray(_EVERYTHING))))
        .groupBy("doc_id")
        .agg(F.collect_list("spans").alias(found := unused_name(documents, "spans")))
    )
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    joined = documents.drop(*added).join(spans, "doc_id", "left")
    left = F.arrow_udf(_without(whole_characters), "n_bytes long, n_removed long, n_spans long, kept binary")
    rest = unused_name(joined, "rest")
    return joined.withColumn(rest, left(F.col(text), found)).select(
        *[F.col(c) for c in joined.columns if c != found], *[F.col(rest)[c].alias(c) for c in added]
    )


def _cut_out(parts: int):
    """A row per part of the values and block of texts: the stretches with shared values.

    The rows of a block travel together, as there are more parts the more text there is.
    Equal stretches of a batch are sent once, with all places where they stand.
    """

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, ends in text_blocks(batch.column(1)):
                owner, start, windows, values = stretches(data, ends)
                cuts = np.searchsorted(owner, np.arange(len(ends)))
                wanted = np.zeros(len(owner), bool)
                for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    own = np.frombuffer(batch.column(2)[first + i].as_buffer(), "<u8")
                    wanted[a:b] = np.isin(values[a:b], own)
                owner, start, windows, values = (x[wanted] for x in (owner, start, windows, values))
                part = ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
                raw = data.tobytes()
                packed = []
                for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
                    rows = order[a:b]
                    known: dict[bytes, int] = {}
                    keys: list[int] = []
                    which = np.empty(len(rows), "<u4")
                    for k, (s, n, v) in enumerate(
                        zip(start[rows].tolist(), windows[rows].tolist(), values[rows].tolist(), strict=True)
                    ):
                        piece = raw[s : s + n + WINDOW - 1]
                        at = known.setdefault(piece, len(known))
                        if at == len(keys):
                            keys.append(v)
                        which[k] = at
                    lengths = np.fromiter(map(len, known), "<u4", len(known))
                    packed.append((
                        b"".join(known),
                        lengths.tobytes(),
                        np.array(keys, "<u8").tobytes(),
                        which.tobytes(),
                        ids[first + owner[rows]].astype("<i8").tobytes(),
                        (start[rows] - ends[owner[rows]]).astype("<i8").tobytes(),
                    ))
                if packed:
                    numbers = pa.array(part[order[cuts]], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [numbers, *(pa.array(c, pa.binary()) for c in zip(*packed, strict=True))],
                        names=["part", "texts", "lengths", "keys", "which", "docs", "starts"],
                    )

    return cut_out


def _repeated(table: pa.Table) -> pa.Table:
    """Byte spans of each document that an earlier one has, from one part of the values."""
    known: dict[bytes, int] = {}
    keys: list[int] = []
    which, docs, starts = [], [], []
    for row in range(len(table)):
        texts, lengths, own_keys, own_which, own_docs, own_starts = (
            table[name][row].as_buffer() for name in ("texts", "lengths", "keys", "which", "docs", "starts")
        )
        texts = texts.to_pybytes()
        ends = np.cumsum(np.frombuffer(lengths, "<u4"), dtype=np.int64).tolist()
        places = np.empty(len(ends), np.int64)
        begin = 0
        for i, (end, key) in enumerate(zip(ends, np.frombuffer(own_keys, "<u8").tolist(), strict=True)):
            at = known.setdefault(texts[begin:end], len(known))
            if at == len(keys):
                keys.append(key)
            places[i] = at
            begin = end
        which.append(places[np.frombuffer(own_which, "<u4")])
        docs.append(np.frombuffer(own_docs, "<i8"))
        starts.append(np.frombuffer(own_starts, "<i8"))
    which, docs, starts = np.concatenate(which), np.concatenate(docs), np.concatenate(starts)
    lengths = np.fromiter(map(len, known), np.int64, len(known))
    first_doc = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, which, docs)

    # Equal windows have the same value, so the values are worked through a chunk at a time.
    texts, values = list(known), np.array(keys, np.uint64)
    known.clear()
    by_value = np.argsort(values, kind="stable")
    ends = np.flatnonzero(np.append(values[by_value[1:]] != values[by_value[:-1]], True)) + 1
    held = np.cumsum(lengths[by_value])
    cuts, begun, last = [0], 0, 0
    for end, total in zip(ends.tolist(), held[ends - 1].tolist(), strict=True):
        if total - begun > CHUNK_BYTES and last > cuts[-1]:
            cuts.append(last)
            begun = int(held[last - 1])
        last = end
    cuts.append(last)
    place = np.empty(len(texts), np.int64)
    place[by_value] = np.arange(len(texts))
    which = place[which]
    order = np.argsort(which, kind="stable")
    which, docs, starts = which[order], docs[order], starts[order]
    found: list[tuple[np.ndarray, ...]] = []
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        own = by_value[first:last]
        windows = lengths[own] - WINDOW + 1
        first_of = _first_documents([texts[i] for i in own], values[own], first_doc[own])
        a, b = np.searchsorted(which, (first, last))
        for at in range(a, b, 50_000):
            part = slice(at, min(at + 50_000, b))
            found.append(_earlier_spans(which[part] - first, docs[part], starts[part], windows, first_of))
    doc, start, end = (np.concatenate(c) for c in zip(*found, strict=True))
    spans = np.empty(len(doc), _SPAN)
    spans["start"], spans["end"] = start, end
    order = np.argsort(doc, kind="stable")
    doc, spans = doc[order], spans[order]
    ids, begin = np.unique(doc, return_index=True)
    pieces = np.split(spans, begin[1:]) if len(ids) else []
    return pa.table({"doc_id": ids, "spans": pa.array([x.tobytes() for x in pieces], pa.binary())})


def _earlier_spans(
    own: np.ndarray, doc: np.ndarray, start: np.ndarray, windows: np.ndarray, first_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of the runs of windows that an earlier document has.

    ``own`` tells which stretch stands at each place, ``windows`` how many windows
    each stretch has, and ``first_of`` the first document of each of them.
    """
    offset = np.cumsum(windows) - windows
    n = windows[own]
    row = np.repeat(np.arange(len(own)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    hit = first_of[offset[own][row] + step] < doc[row]
    row, step = row[hit], step[hit]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    return doc[row[first]], start[row[first]] + step[first], start[row[last]] + step[last] + WINDOW


def _first_documents(texts: list[bytes], values: np.ndarray, first_doc: np.ndarray) -> np.ndarray:
    """First document of every window of some stretches, sorted by value."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    if values[0] == values[-1] and lengths.sum() > CHUNK_BYTES:
        return _first_by_contents(texts, lengths, first_doc)
    windows = lengths - WINDOW + 1
    offset = np.cumsum(windows) - windows
    first_of = np.repeat(first_doc, windows)
    low, high = _with_twins(b"".join(texts), lengths)
    cut = [text[a:b] for text, a, b in zip(texts, low.tolist(), high.tolist(), strict=True)]
    chunk: list[int] = []
    held = 0
    order = np.flatnonzero(high).tolist()
    for k, i in enumerate(order):
        chunk.append(i)
        held += len(cut[i])
        if k + 1 == len(order) or held >= SORTED_BYTES and values[order[k + 1]] != values[i]:
            if held > 2 * SORTED_BYTES:
                whole = [cut[j] for j in chunk]
                sizes = (high - low)[chunk]
                firsts = _first_by_contents(whole, sizes, first_doc[chunk])
                n = sizes - WINDOW + 1
                first_of[np.repeat((offset + low)[chunk] - np.cumsum(n) + n, n) + np.arange(n.sum())] = firsts
            else:
                _first_by_suffixes(cut, chunk, first_doc, offset + low, first_of)
            chunk, held = [], 0
    return first_of


def _first_by_contents(texts: list[bytes], lengths: np.ndarray, first_doc: np.ndarray) -> np.ndarray:
    """First document of every window, where one value has too much text for a suffix array.

    The windows are split by their hashes into parts of bounded size, and those of
    a part are sorted by their bytes.
    """
    windows = lengths - WINDOW + 1
    begin, before = np.cumsum(lengths) - lengths, np.cumsum(windows) - windows
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = np.empty(windows.sum(), np.uint64)
    inside = np.ones(len(data), bool)
    for back in range(1, WINDOW):
        inside[begin + lengths - back] = False
    done = 0
    for a in range(0, len(data) - WINDOW + 1, CHUNK_BYTES):
        own = window_hashes(data[a : a + CHUNK_BYTES + WINDOW - 1], WINDOW)
        own = own[inside[a : a + len(own)]]
        hashes[done : done + len(own)] = own
        done += len(own)
    first_of = np.repeat(first_doc, windows)
    content = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    parts = len(hashes) // CHUNK_BYTES + 1
    limits = [np.uint64(p * (1 << 64) // parts) for p in range(parts)]
    for p, low in enumerate(limits):
        chosen = hashes >= low
        if p + 1 < parts:
            chosen &= hashes < limits[p + 1]
        chosen = np.flatnonzero(chosen)
        owner = np.searchsorted(before, chosen, "right") - 1
        bytes_of = content[begin[owner] + chosen - before[owner]].view(f"S{WINDOW}").ravel()
        order = np.argsort(bytes_of)
        bytes_of, chosen = bytes_of[order], chosen[order]
        new = np.flatnonzero(np.append(True, bytes_of[1:] != bytes_of[:-1])) if len(chosen) else chosen
        if len(new):
            first_of[chosen] = np.repeat(np.minimum.reduceat(first_of[chosen], new), np.diff(np.append(new, len(chosen))))
    return first_of


def _with_twins(joined: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each text, from its first to its last window whose hash occurs again.

    Windows outside it have no equal anywhere, so only these parts need sorting.
    Both ends are 0 for a text without such a window.
    """
    begin = np.cumsum(lengths) - lengths
    windows = lengths - WINDOW + 1
    before = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(lengths)), windows)
    step = np.arange(len(owner)) - before[owner]
    hashes = window_hashes(np.frombuffer(joined, np.uint8), WINDOW)[begin[owner] + step]
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    owner, step = owner[again], step[again]
    low, high = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    found, first = np.unique(owner, return_index=True)
    last = np.append(first[1:], len(owner)) - 1
    low[found], high[found] = step[first], step[last[: len(found)]] + WINDOW
    return low, high


def _first_by_suffixes(
    texts: list[bytes], chosen: list[int], first_doc: np.ndarray, offset: np.ndarray, first_of: np.ndarray
) -> None:
    """Set the first document of every window of the chosen texts from their suffix array."""
    lengths = np.array([len(texts[i]) + 1 for i in chosen])
    joined = b"\xff".join([texts[i] for i in chosen] + [b""])
    suffixes = np.array(suffix_array(joined))
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(chosen)), lengths)
    suffixes = suffixes[suffixes - begin[owner[suffixes]] <= lengths[owner[suffixes]] - 1 - WINDOW]
    data = np.frombuffer(joined, np.uint8)
    content = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    new = np.ones(len(suffixes), bool)
    new[1:] = (content[suffixes[1:]] != content[suffixes[:-1]]).any(axis=1)
    own = np.array(chosen)[owner[suffixes]]
    first = np.minimum.reduceat(first_doc[own], np.flatnonzero(new))
    first_of[offset[own] + suffixes - begin[owner[suffixes]]] = first[np.cumsum(new) - 1]


def _character_start(data: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on, in steps of 1 or -1, that is not inside a UTF-8 character."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += step
    return at


def _without(whole_characters: bool):
    """Texts without their spans, and how much went."""

    def without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            rows = []
            for text, own in zip(texts, spans, strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, removed, runs, last = [], 0, 0, 0
                found = np.frombuffer(b"".join(own.as_py() or []), _SPAN)
                for start, end in np.sort(found, order=["start", "end"]).tolist():
                    end = min(end, len(data))
                    if whole_characters:
                        start, end = _character_start(data, start, -1), _character_start(data, end, 1)
                    if end <= last:
                        continue
                    if start > last or not runs:
                        kept.append(data[last:start])
                        runs += 1
                    removed += end - max(start, last)
                    last = end
                kept.append(data[last:])
                rows.append((len(data), removed, runs, b"".join(kept)))
            names = ["n_bytes", "n_removed", "n_spans", "kept"]
            types = [pa.int64()] * 3 + [pa.binary()]
            values = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(values, types, strict=True)], names=names)

    return without
