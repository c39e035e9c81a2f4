"""Substring dedup on words, by super-k-mer partitioning.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket.  There, sorting finds all equal windows exactly, and a
window is a copy if a smaller document id holds it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from learnerlake.llm import text as tx
from learnerlake.llm import windows as wd

GRAM = 3  # words of a minimiser


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each one ends there."""
    sizes = ends - starts + 1
    to = np.cumsum(sizes)
    if not len(to):
        return np.zeros(0, np.uint8), to
    joined = data[np.minimum(wd.ranges(starts, sizes), len(data) - 1)]
    joined[to - 1] = 32
    return joined, to


def runs_of(docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[wd.Runs, np.ndarray]:
    """The runs of all windows of a chunk, and their minimisers' hashes."""
    starts, ends = tx.word_spans(data, bounds)
    rows = np.searchsorted(bounds, starts, "right") - 1
    joined, to = spaced(data, starts, ends)
    hashes = tx.window_hashes(tx.span_hashes(data, starts, ends), GRAM)
    anchor = wd.anchors(hashes, width - GRAM + 1)
    valid = tx.same_row(rows, width)
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    word = np.append(0, to)
    begin = word[first]
    key = tx.mix(hashes[anchor[first]])
    row = rows[first]
    top = np.searchsorted(rows, np.arange(len(docs)))
    size = word[first + count + width - 1] - begin
    return wd.Runs(docs[row], first - top[row], count, key >> np.uint64(32), begin, size, joined), key


def copied(runs: wd.Runs, width: int) -> list[np.ndarray]:
    """Spans of words (doc, start, end) whose windows a smaller document id holds too."""
    runs = wd.meeting(runs)
    if not len(runs.doc):
        return []
    twice = wd.later(wd.equal_strings(runs.data, runs.begin, runs.size), runs.doc)
    found = [np.stack((runs.doc, runs.start, runs.start + runs.count + width - 1))[:, twice]]
    # The windows of what is left, one by one.
    for part in wd.parted(wd.meeting(runs.take(~twice))):
        joined = part.data[wd.ranges(part.begin, part.size)]
        word = np.append(0, np.flatnonzero(joined == 32) + 1)
        words = part.count + width - 1
        first = wd.ranges(np.cumsum(words) - words, part.count)
        doc = np.repeat(part.doc, part.count)
        start = wd.ranges(part.start, part.count)
        begin = word[first]
        twice = wd.later(wd.equal_strings(joined, begin, word[first + width] - begin), doc)
        found.append(wd.joined_spans(np.stack((doc, start, start + width))[:, twice]))
    return found


def remove_copied_passages(docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document.

    Every word in a window of ``width`` words that a document with a smaller id
    holds too is removed; the other words stay, with one space between them.
    Windows are judged on the input.  Null and empty texts have no words.  Ids
    must be integers.  Where different texts share an id, their order is that of a
    hash; texts without an id come after all others.  A row that repeats another
    counts as the same document.
    """
    docs, numbers = wd.numbered(docs.select(doc_id, text))
    buckets = wd.bucket_count(docs, text)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.smaller(batches, wd.SEND_BYTES):
            data, bounds = tx.text_bytes(batch.column(1))
            ids = batch.column(0).fill_null(wd.NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = [
                runs_of(ids[a:b], data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], width)
                for a, b in tx.chunks(bounds)
            ]
            if not parts:
                continue
            runs, key = wd.Runs.joined([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            # Copies within the batch are settled here, so a common passage leaves it once.
            twice = wd.later(wd.equal_strings(runs.data, runs.begin, runs.size), runs.doc)
            done = wd.joined_spans(np.stack((runs.doc, runs.start, runs.start + runs.count + width - 1))[:, twice])
            bucket = (key[~twice] % np.uint64(buckets)).astype(np.int64)
            yield wd.sent(runs.take(~twice), bucket, tuple(done))

    def sizes(count: np.ndarray, joined: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(joined == 32) + 1
        return np.diff(ends[np.cumsum(count + width - 1) - 1], prepend=0)

    def meet(table: pa.Table) -> pa.Table:
        runs, done = wd.received(table, sizes)
        found = copied(runs, width) if runs else []
        return wd.span_table(done + ([wd.joined_spans(np.concatenate(found, axis=1))] if found else []), buckets)

    spans = docs.mapInArrow(send, wd.SENT).groupBy("bucket").applyInArrow(meet, wd.SPANS)

    def finish(data: np.ndarray, bounds: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> list:
        starts, ends = tx.word_spans(data, bounds)
        top = np.searchsorted(starts, bounds)
        gone = tx.covered(top[row] + start, top[row] + end, len(starts))
        body, to = spaced(data, starts[~gone], ends[~gone])
        left = np.append(0, np.cumsum(~gone))[top]
        cut = np.append(0, to)[left]
        last = np.zeros(len(body), bool)
        last[cut[1:][np.diff(left) > 0] - 1] = True  # the space after a document's last word
        cut = cut - np.append(0, np.cumsum(last))[cut]
        kept = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(cut.astype("<i4")), pa.py_buffer(np.ascontiguousarray(body[~last]))
        )
        return [np.diff(top), np.diff(top) - np.diff(left), kept]

    schema = f"{doc_id} long, n_words long, n_removed long, kept_text string"
    return wd.with_given_ids(wd.without_spans(docs, spans, buckets, schema, finish), numbers)
