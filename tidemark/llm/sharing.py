"""Values that several texts have in common, found fragment by fragment.

The range of 64-bit values is cut into fragments; a task counts, for one
fragment, in how many texts each value occurs.  Values travel packed, a row per
batch of texts and fragment, and return to their batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

FRAGMENT_VALUES = 4_000_000  # handled at once by a task that counts a fragment

_TEXTS_AT_ONCE = 2000


def shared_values(
    texts: DataFrame,
    values_of: Callable[[pa.Array], Iterator[tuple[np.ndarray, bytes]]],
    fragments: int,
    gather: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Gather for each text the values that other texts have too.

    ``texts`` has doc_id (long) and text; ``values_of`` yields, for each text of a
    column, its distinct values (uint64) and what identifies it.  Of texts with
    the same identity only the one of the smallest id counts or gets any.  ``gather`` gets, for a batch of
    texts, their ids, numbers of values, the shared values (each text's rarest
    first) and the places where each text's begin and end, and returns a table of
    ``schema``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per fragment and batch of texts, with the texts' values in that fragment."""
        part, number = TaskContext.get().partitionId(), 0
        for whole_batch in batches:
            for first in range(0, len(whole_batch), _TEXTS_AT_ONCE):
                batch = whole_batch.slice(first, _TEXTS_AT_ONCE)
                sets, identities = zip(*values_of(batch.column(1)), strict=True)
                marks = np.array([int.from_bytes(blake2b(x, digest_size=8).digest(), "little") for x in identities], "<u8")
                sizes = np.array([len(s) for s in sets], "<u4")
                ids = batch.column(0).to_numpy()
                values = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                fragment = ((values >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(fragment, kind="stable")
                ends = np.searchsorted(fragment[order], np.arange(fragments + 1))
                rows = []
                for f in np.flatnonzero(np.diff(ends)).tolist():
                    own = order[ends[f] : ends[f + 1]]
                    counts = np.bincount(owner[own], minlength=len(sets))
                    having = np.flatnonzero(counts)
                    packed = (ids[having], marks[having], sizes[having], counts[having].astype("<u4"), values[own])
                    rows.append((f, *(x.tobytes() for x in packed)))
                if rows:
                    numbers, *packed = zip(*rows, strict=True)
                    columns = [
                        pa.array(numbers, pa.int32()),
                        pa.array([part << 32 | number] * len(rows), pa.int64()),
                        *(pa.array(c, pa.binary()) for c in packed),
                    ]
                    names = ["fragment", "batch", "ids", "marks", "sizes", "counts", "values"]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                number += 1

    def counted(table: pa.Table) -> pa.Table:
        """The fragment's values that several texts have, with the number of texts."""
        # Texts of one identity have the same values, so all of them are here.
        ids, marks, sizes, counts = (
            _joined(table[name], dtype) for name, dtype in (("ids", "<i8"), ("marks", "<u8"), ("sizes", "<u4"), ("counts", "<u4"))
        )
        by_mark = np.lexsort((ids, marks))
        marks = marks[by_mark]
        first = np.ones(len(ids), bool)
        first[by_mark[1:]] = marks[1:] != marks[:-1]
        every = _joined(table["values"], "<u8")
        counting = np.repeat(first, counts)
        every = every[counting]
        del counting
        # A fragment is large, so what is not needed any more goes at once.
        order = np.argsort(every)
        ranked = every[order]
        edge = np.ones(len(every) + 1, bool)
        np.not_equal(ranked[1:], ranked[:-1], out=edge[1:-1])
        del ranked
        runs = np.diff(np.flatnonzero(edge)).astype(np.uint32)
        texts_with = np.empty(len(every), np.uint32)
        texts_with[order] = np.repeat(runs, runs)
        del order, edge, runs
        columns: dict[str, list[bytes]] = {"ids": [], "sizes": [], "counts": [], "values": [], "texts": []}
        row = at = 0
        for raw in table["counts"]:
            own = slice(row, row := row + len(raw.as_buffer()) // 4)
            owner = np.repeat(np.arange(int(first[own].sum())), counts[own][first[own]])
            part = slice(at, at := at + len(owner))
            shared = texts_with[part] > 1
            some, held = np.unique(owner[shared], return_counts=True)
            columns["ids"].append(ids[own][first[own]][some].tobytes())
            columns["sizes"].append(sizes[own][first[own]][some].tobytes())
            columns["counts"].append(held.astype("<u4").tobytes())
            columns["values"].append(every[part][shared].tobytes())
            columns["texts"].append(texts_with[part][shared].tobytes())
        return pa.table([table["batch"], *(pa.array(c, pa.binary()) for c in columns.values())], names=["batch", *columns])

    def gathered(table: pa.Table) -> pa.Table:
        """The batch's texts with their shared values."""
        ids, first, text = np.unique(_joined(table["ids"], "<i8"), return_index=True, return_inverse=True)
        sizes = _joined(table["sizes"], "<u4")[first].astype(np.int64)
        owner = np.repeat(text, _joined(table["counts"], "<u4"))
        values = _joined(table["values"], "<i8")
        order = np.lexsort((values, _joined(table["texts"], "<u4"), owner))
        owner, values = owner[order], values[order]
        new = np.ones(len(owner), bool)  # a repeated row has each value twice
        new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
        return gather(ids, sizes, values[new], np.searchsorted(owner[new], np.arange(len(ids) + 1)))

    return (
        texts.mapInArrow(cut, "fragment int, batch long, ids binary, marks binary, sizes binary, counts binary, values binary")
        .groupBy("fragment")
        .applyInArrow(counted, "batch long, ids binary, sizes binary, counts binary, values binary, texts binary")
        .groupBy("batch")
        .applyInArrow(gathered, schema)
    )


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The numbers of all rows of a column of raw arrays."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column])
