"""Substring dedup on bytes, by range-partitioned suffixes.

Every window of 100 bytes is a suffix cut at that length.  Only suffixes at
anchors are dealt out: sampled splitters divide them into ranges of leading
bytes, and the windows around an anchor travel with it.  Each range sorts its
strings by multikey quicksort, eight bytes at a time.  Two suffixes that start
with the same 16 bytes always fall into the same range, so no equal pair lies
on both sides of a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import text as tx
from learnerlake.llm import windows as wd

GRAM = 16  # bytes of an anchor
#: Text from which the splitters are drawn, about.
SAMPLE_BYTES = 8_000_000


def runs_of(docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[wd.Runs, np.ndarray]:
    """The runs of all windows of a chunk, and the 16 leading bytes at their anchors as two numbers."""
    empty = np.zeros(0, np.int64)
    if len(data) < width:
        return wd.Runs(*[empty] * 6, data), np.zeros((2, 0), np.uint64)
    eights = np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    hashes = eights[:-8] * np.uint64(0x9E3779B97F4A7C15) + eights[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    anchor = wd.anchors(hashes, width - GRAM + 1)
    sizes = np.diff(bounds)
    valid = np.zeros(len(anchor) + 1, np.int8)
    long_enough = sizes >= width
    np.add.at(valid, bounds[:-1][long_enough], 1)
    np.add.at(valid, bounds[1:][long_enough] - width + 1, -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else empty
    row = np.searchsorted(bounds, first, "right") - 1
    at = anchor[first]
    mark = hashes[at] & np.uint64(0xFFFFFFFF)
    return wd.Runs(docs[row], first - bounds[row], count, mark, first, count + width - 1, data), np.stack(
        (eights[at], eights[at + 8])
    )


def ranges_of(lead: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The range of each suffix; leading bytes that fill several ranges are dealt by the bytes that follow."""
    low = np.searchsorted(splitters, lead[0], "left")
    high = np.searchsorted(splitters, lead[0], "right")
    return low + (tx.mix(lead[1]) % (high - low + 1).astype(np.uint64)).astype(np.int64)


def copied(runs: wd.Runs, width: int) -> list[np.ndarray]:
    """Spans of bytes (doc, start, end) whose windows also start earlier."""
    runs = wd.meeting(runs)
    if not len(runs.doc):
        return []
    twice = wd.later(wd.equal_strings(runs.data, runs.begin, runs.size), runs.doc, runs.start)
    found = [np.stack((runs.doc, runs.start, runs.start + runs.size))[:, twice]]
    # The windows of what is left, one by one.
    for part in wd.parted(wd.meeting(runs.take(~twice))):
        doc = np.repeat(part.doc, part.count)
        start = wd.ranges(part.start, part.count)
        begin = wd.ranges(part.begin, part.count)
        twice = wd.later(wd.equal_strings(part.data, begin, np.full(len(begin), width)), doc, start)
        found.append(wd.joined_spans(np.stack((doc, start, start + width))[:, twice]))
    return found


def remove_copied_bytes(docs: DataFrame, width: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    A byte is removed if a string of ``width`` bytes that covers it also starts
    earlier: in a document with a smaller id, or before it in its own.  Strings
    are judged on the input.  ``kept`` is binary, as a cut may part a character.
    Null and empty texts have no bytes.  Ids must be integers.  Where different texts
    share an id, their order is that of a hash; texts without an id come after all
    others.  A row that repeats another counts as the same document.
    """
    docs, numbers = wd.numbered(docs.select(doc_id, text))
    buckets = wd.bucket_count(docs, text)

    def runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[wd.Runs, np.ndarray]]:
        for batch in tx.smaller(batches, wd.SEND_BYTES):
            data, bounds = tx.text_bytes(batch.column(1))
            ids = batch.column(0).fill_null(wd.NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = [
                runs_of(ids[a:b], data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], width)
                for a, b in tx.chunks(bounds)
            ]
            if parts:
                yield wd.Runs.joined([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lead in runs_of_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(lead[0].view(np.int64))], ["lead"])

    one_in = max(1, buckets * wd.BUCKET_BYTES // SAMPLE_BYTES)
    sample = docs.where(F.pmod(F.xxhash64(doc_id), F.lit(one_in)) == 0).mapInArrow(leads, "lead long").toArrow()
    sample = np.sort(sample["lead"].to_numpy().view(np.uint64))
    splitters = sample[np.arange(1, buckets) * len(sample) // buckets] if len(sample) else sample

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, lead in runs_of_batches(batches):
            # Copies within the batch are settled here, so a common passage leaves it once.
            twice = wd.later(wd.equal_strings(runs.data, runs.begin, runs.size), runs.doc, runs.start)
            done = wd.joined_spans(np.stack((runs.doc, runs.start, runs.start + runs.size))[:, twice])
            yield wd.sent(runs.take(~twice), ranges_of(lead[:, ~twice], splitters), tuple(done))

    def meet(table: pa.Table) -> pa.Table:
        runs, done = wd.received(table, lambda count, _: count + width - 1)
        found = copied(runs, width) if runs else []
        return wd.span_table(done + ([wd.joined_spans(np.concatenate(found, axis=1))] if found else []), buckets)

    spans = docs.mapInArrow(send, wd.SENT).groupBy("bucket").applyInArrow(meet, wd.SPANS)

    def finish(data: np.ndarray, bounds: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> list:
        gone = tx.covered(bounds[row] + start, bounds[row] + end, len(data))
        opened = gone.copy()
        opened[1:] &= ~gone[:-1]
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        opened[first] = gone[first]
        total = lambda mask: np.append(0, np.cumsum(mask))[bounds]
        kept = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(total(~gone).astype("<i4")), pa.py_buffer(np.ascontiguousarray(data[~gone]))],
        )
        return [np.diff(bounds), np.diff(total(gone)), np.diff(total(opened)), kept]

    schema = f"{doc_id} long, n_bytes long, n_removed long, n_spans long, kept binary"
    return wd.with_given_ids(wd.without_spans(docs, spans, buckets, schema, finish), numbers)
