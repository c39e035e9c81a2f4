"""Repeated windows over a corpus: minimiser runs and exact comparison of strings.

A window is a fixed number of consecutive items (bytes or words).  Its anchor is
the item sequence in it with the smallest hash, so equal windows have equal
anchors.  Consecutive windows with one anchor form a run, which travels as one
string to the bucket that its anchor names, and meets there every run that can
hold an equal window.  In a task, all work is done on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import text as tx
from learnerlake.session import run_dir

#: Text for each bucket, on average.
BUCKET_BYTES = 4_000_000

#: Text whose runs a task holds and sends at a time; a batch of Spark's is bounded in rows only.
SEND_BYTES = 12_000_000

#: Windows that a task compares one by one at a time.
WINDOWS = 400_000

LEVEL = 5  # of compression

SENT = "bucket int, runs long, body binary"
NO_ID = -(1 << 63)  # stands for a null id on the way
SPANS = "part int, doc long, start long, end long"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` consecutive hashes, the first one on a tie."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(hashes) - width + 1], least[width - reach :])
    return (least & low).astype(np.int64)


def equal_strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A label for each string of ``data``; equal strings, and only these, share one.

    Multikey sorting: strings are sorted by eight bytes at a time, and only
    those that still have an equal go on to the next eight.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    mask = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    _, labels = np.unique(sizes, return_inverse=True)
    labels = labels.astype(np.int64)
    active, depth, free = np.arange(len(starts)), 0, len(starts) + 1
    while len(active):
        left = np.minimum(sizes[active] - depth, 8)
        key = words[np.minimum(starts[active] + depth, len(data))] & mask[np.maximum(left, 0)]
        order = np.lexsort((key, labels[active]))
        active, key, old = active[order], key[order], labels[active[order]]
        new = np.ones(len(active), bool)
        new[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        labels[active] = free + np.cumsum(new)
        free += len(active) + 1
        single = new & np.append(new[1:], True)
        depth += 8
        active = active[~single & (sizes[active] > depth)]
    return labels


def later(labels: np.ndarray, *rank: np.ndarray) -> np.ndarray:
    """Which items have an equal label and a higher rank (by the first array, then the next) than another."""
    order = np.lexsort((*rank[::-1], labels))
    first = np.flatnonzero(np.diff(labels[order], prepend=-1))
    owner = order[np.repeat(first, np.diff(first, append=len(order)))]
    higher, tied = np.zeros(len(order), bool), np.ones(len(order), bool)
    for values in rank:
        higher |= tied & (values[order] > values[owner])
        tied &= values[order] == values[owner]
    found = np.zeros(len(order), bool)
    found[order] = higher
    return found


@dataclass
class Runs:
    """Runs of windows: document, first item, number of windows, a mark of the anchor, and the string."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    mark: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    data: np.ndarray

    def take(self, which: np.ndarray) -> Runs:
        return Runs(*(getattr(self, f.name)[which] for f in fields(self)[:-1]), self.data)

    @classmethod
    def joined(cls, parts: list[Runs]) -> Runs:
        """The runs of several chunks over one array of bytes."""
        shifts = np.cumsum([0, *(len(p.data) for p in parts)])
        begin = np.concatenate([p.begin + shift for p, shift in zip(parts, shifts, strict=False)])
        columns = {f.name: np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls)}
        return cls(**columns | {"begin": begin})

    def packed(self) -> bytes:
        """All columns and strings, compressed; documents as differences, which take less."""
        body = (
            np.diff(self.doc, prepend=0).astype("<i8"), self.start.astype("<u4"), self.count.astype("<u2"),
            (self.mark & 0xFFFF).astype("<u2"), (self.mark >> 16 & 0xFF).astype("u1"),
            self.data[ranges(self.begin, self.size)],
        )
        return zstandard.compress(b"".join(part.tobytes() for part in body), LEVEL)

    @classmethod
    def unpacked(cls, rows: Iterable[tuple[int, bytes]], sizes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Runs:
        """The runs of several packed rows; ``sizes`` tells each string's bytes from the counts and all bytes."""
        parts = []
        for rows_in, packed in rows:
            body, at, columns = zstandard.decompress(packed), 0, []
            for kind in ("<i8", "<u4", "<u2", "<u2", "u1"):
                columns.append(np.frombuffer(body, kind, rows_in, at).astype(np.int64))
                at += rows_in * np.dtype(kind).itemsize
            parts.append((np.cumsum(columns[0]), *columns[1:], np.frombuffer(body, np.uint8, offset=at)))
        doc, start, count, low, high, data = (np.concatenate(x) for x in zip(*parts, strict=True))
        size = sizes(count, data)
        return cls(doc, start, count, high << 16 | low, np.cumsum(size) - size, size, data)


def meeting(runs: Runs) -> Runs:
    """The runs whose anchor's mark another one has too; no other can hold an equal window."""
    _, group, counts = np.unique(runs.mark, return_inverse=True, return_counts=True)
    return runs.take(np.flatnonzero(counts[group] > 1))


def parted(runs: Runs) -> Iterator[Runs]:
    """The runs in parts of about ``WINDOWS`` windows; those with one mark stay together."""
    runs = runs.take(np.argsort(runs.mark, kind="stable"))
    first = np.append(np.flatnonzero(np.diff(runs.mark, prepend=-1)), len(runs.mark))
    windows = np.append(0, np.cumsum(runs.count))[first]
    group = 0
    while group < len(first) - 1:
        last = max(group + 1, int(np.searchsorted(windows, windows[group] + WINDOWS, "right")) - 1)
        yield runs.take(np.arange(first[group], first[last]))
        group = last


def sent(runs: Runs, bucket: np.ndarray, done: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, and one with the spans that are settled already."""
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs.take(order), bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = [
        (int(bucket[a]), b - a, runs.take(np.arange(a, b)).packed())
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(bucket)], strict=len(first) > 0)
    ]
    if len(done[0]):
        body = zstandard.compress(np.stack(done).astype("<i8").tobytes(), LEVEL)
        rows.append((int(done[0][0]) % (int(bucket[-1]) + 1 if len(bucket) else 1), -len(done[0]), body))
    columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "runs", "body"])


def received(table: pa.Table, sizes: Callable) -> tuple[Runs | None, list[np.ndarray]]:
    """The runs of a bucket and the settled spans that came with them."""
    rows = list(zip(table["runs"].to_pylist(), table["body"].to_pylist(), strict=True))
    done = [np.frombuffer(zstandard.decompress(body), "<i8").reshape(3, -1) for n, body in rows if n < 0]
    rows = [row for row in rows if row[0] > 0]
    return (Runs.unpacked(rows, sizes) if rows else None), done


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The group in which a document meets its spans."""
    return (tx.mix(ids) % np.uint64(parts)).astype(np.int32)


def span_table(found: list[np.ndarray], parts: int) -> pa.Table:
    doc, start, end = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return pa.table({"part": part_of(doc, parts), "doc": doc, "start": start, "end": end})


def joined_spans(found: np.ndarray) -> np.ndarray:
    """The spans with overlapping ones of a document made one."""
    doc, start, end = found[:, np.lexsort((found[1], found[0]))]
    if not len(doc):
        return found
    base = np.cumsum(np.diff(doc, prepend=doc[0]) != 0) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + base)
    new = np.append(True, (start + base)[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return np.stack((doc[new], start[new], (reach - base)[last]))


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The documents (id, text) with an id of their own each, and the original ids by these.

    Ids that are unique stay, and nothing more is returned.  Otherwise rows are numbered
    in the order of ids, then of a hash of the text; those without an id come last.  Rows
    equal in both get one number.
    """
    doc_id, text = docs.columns
    if docs.groupBy(doc_id).count().where(f"count > 1 OR `{doc_id}` IS NULL").isEmpty():
        return docs, None
    rows = docs.select(F.col(doc_id).alias("given"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    order = [F.col("given").asc_nulls_last(), F.col("hash")]
    numbers = rows.select("given", "hash").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    path = run_dir(docs.sparkSession, "numbers")
    numbers.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbers = docs.sparkSession.read.parquet(path)
    same = rows["given"].eqNullSafe(numbers["given"]) & (rows["hash"] == numbers["hash"])
    return rows.join(numbers, same).select(F.col("number").alias(doc_id), F.col("text").alias(text)), numbers


def with_given_ids(found: DataFrame, numbers: DataFrame | None) -> DataFrame:
    """The result by number with the ids that the documents came with; the id is the first column."""
    if numbers is None:
        return found
    doc_id, *others = found.columns
    return found.join(numbers, found[doc_id] == numbers["number"]).select(F.col("given").alias(doc_id), *others)


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for this much text, so that each fits in a task's memory."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // BUCKET_BYTES


def without_spans(
    docs: DataFrame, spans: DataFrame, parts: int, schema: str, finish: Callable[..., list]
) -> DataFrame:
    """Every document (id, text) with its spans, as ``finish`` puts them together.

    Texts travel compressed, many in a row, and meet their spans in ``parts``
    groups.  ``finish`` gets bytes, bounds, and the row, start and end of each
    span, and returns all columns but the id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = tx.text_bytes(batch.column(1))
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
            part = part_of(ids, parts)
            order = np.argsort(part, kind="stable")
            rows = []
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
                sizes = np.diff(bounds)[group]
                body = (ids[group].astype("<i8"), sizes.astype("<i8"), data[ranges(bounds[group], sizes)])
                packed = zstandard.compress(b"".join(x.tobytes() for x in body), LEVEL)
                rows.append((int(part[group[0]]), len(group), packed))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "texts", "body"])

    def meet(texts: pa.Table, marks: pa.Table) -> pa.Table:
        ids, sizes, bodies = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
        for count, packed in zip(texts["texts"].to_pylist(), texts["body"].to_pylist(), strict=True):
            body = zstandard.decompress(packed)
            ids.append(np.frombuffer(body, "<i8", count))
            sizes.append(np.frombuffer(body, "<i8", count, 8 * count))
            bodies.append(np.frombuffer(body, np.uint8, offset=16 * count))
        ids, bounds = np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(sizes)))
        # Equal rows share an id and get the same spans.
        order = np.argsort(ids, kind="stable")
        doc, start, end = (marks[name].to_numpy() for name in ("doc", "start", "end"))
        low, high = (np.searchsorted(ids[order], doc, side) for side in ("left", "right"))
        row = order[ranges(low, high - low)]
        start, end = np.repeat(start, high - low), np.repeat(end, high - low)
        columns = finish(np.concatenate(bodies), bounds, row, start, end)
        return pa.Table.from_arrays([pa.array(ids, mask=ids == NO_ID), *map(_array, columns)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    texts = docs.mapInArrow(pack, "part int, texts long, body binary")
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(meet, schema)


def _array(column: np.ndarray | pa.Array) -> pa.Array:
    return column if isinstance(column, pa.Array) else pa.array(column)
