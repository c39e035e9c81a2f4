"""Numpy views of Arrow text columns, shared by the operators that run in tasks.

A batch's texts are handled as one byte array plus offsets, so words, lines
and n-grams of thousands of documents are found by a few array operations.
White space is always the six ASCII characters space, tab, newline, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Documents are worked on in groups of about this many bytes.  It bounds the
#: temporary arrays of a task; a longer document forms a group of its own.
CHUNK_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix generator)."""
    x = values.astype(np.uint64, copy=True)
    x += _STEP
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(256))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's bounds; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes together."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def smaller(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The batches of (id, text) cut into ones of about ``limit`` bytes of text."""
    for batch in batches:
        for first, last in chunks(text_bytes(batch.column(1))[1], limit):
            yield batch.slice(first, last - first)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; a word never crosses a row's border."""
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    power *= _BYTE_CODE[data]
    np.cumsum(power, out=total[1:])
    undo = np.full(len(data) + 1, _INVERSE, np.uint64)
    undo[0] = 1
    np.multiply.accumulate(undo, out=undo)
    found = (total[ends] - total[starts]) * undo[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive items."""
    count = len(items) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    found = np.zeros(count, np.uint64)
    for shift in range(width):
        found *= np.uint64(_BASE)
        found += items[shift : shift + count]
    return mix(found)


def same_row(rows: np.ndarray, width: int) -> np.ndarray:
    """Whether the window starting at each item ends in the row it starts in."""
    count = max(0, len(rows) - width + 1)
    return rows[:count] == rows[width - 1 :][:count]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``mask`` holds."""
    edge = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
