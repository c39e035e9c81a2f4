"""Benchmark decontamination by the q-gram lemma and banded alignment.

A benchmark item is cut into overlapping segments: short ones at a small stride,
so that a quote holds a whole one wherever it begins, and long ones, which bear
edits that lie close together.  A stretch of text within k edits of a segment of m
characters shares at least m - q + 1 - k * q of its q-grams, all of them on
neighbouring diagonals.  So shared q-grams are counted in overlapping diagonal
bands, first for whole items, and only bands that reach the bound are aligned.
Items too short for that are looked for as they are, at word borders.
The benchmark is the query set: it travels in blocks of bounded size to the
documents, which are neither shuffled nor compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from learnerlake.llm import text as tx
from learnerlake.llm.windows import ranges as _ranges

GRAM = 8  # bytes, which one 64-bit number holds
#: Any quote of QUOTE + QUOTE_STRIDE bytes holds a short segment.
QUOTE, QUOTE_STRIDE = 64, 8
SEGMENT, STRIDE = 96, 48
#: Edits allowed for each byte of a segment.
EDIT_SHARE = 0.08
#: Diagonals of a band; a band starts at every half width.
BAND = 16
TABLE_BITS = 21
#: Segments that are aligned at a time, which bounds the memory for it.
ALIGNED = 20_000
#: Benchmark text that one pass over the documents carries.
BLOCK_BYTES = 4_000_000

MATCH = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("edits", T.LongType()),
])
#: Bytes of letters and digits; all letters beyond ASCII are made of bytes from 128 on.
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_ARROW_MATCH = pa.struct([(name, pa.int64()) for name in MATCH.names])


def normal(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with every run of white space as one space, and where each came from."""
    space = tx.IS_SPACE[data]
    keep = np.flatnonzero(~(space & np.concatenate(([False], space[:-1]))))
    return np.where(space[keep], np.uint8(32), data[keep]), keep


def grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every place on, as numbers; a view without copies."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - GRAM + 1,), "<u8", np.ascontiguousarray(data), strides=(1,))


def item_bytes(text: str) -> np.ndarray:
    """An item as it is looked for."""
    return normal(np.frombuffer(text.strip(" \t\n\v\f\r").encode(), np.uint8))[0]


class ShortItems:
    """Items under ``min_chars`` bytes, found where they stand as a whole between word borders."""

    def __init__(self, rows: list[tuple[int, str]], min_chars: int):
        self.items: dict[str, list[int]] = {}
        for item, text in rows:
            data = item_bytes(text)
            if 0 < len(data) < min_chars:
                self.items.setdefault(data.tobytes().decode("latin-1"), []).append(item)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for text, items in self.items.items():
            found.add_word(text, (len(text), items))
        found.make_automaton()
        return found

    @staticmethod
    def matches(
        automaton: ahocorasick.Automaton, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, start byte, end byte, 0) of every place."""
        body, places = normal(data)
        edges = np.searchsorted(places, bounds)
        for last, (size, items) in automaton.iter(body.tobytes().decode("latin-1")):
            start, end = last + 1 - size, last + 1
            row = int(np.searchsorted(edges, start, "right")) - 1
            low, high = edges[row], edges[row + 1]
            inside = (start > low and _LETTER[body[start - 1 : start + 1]].all()) or (
                end < high and _LETTER[body[end - 1 : end + 1]].all()
            )
            if end <= high and not inside:
                for item in items:
                    yield row, item, int(places[start]), int(places[last]) + 1, 0


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def _crowded(keys: np.ndarray, least: int) -> np.ndarray:
    """Whether each key occurs ``least`` times, counted together with the next or the previous number."""
    distinct, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    if not len(distinct):
        return np.zeros(0, bool)
    follows = np.append(distinct[1:] == distinct[:-1] + 1, False)
    enough = counts + follows * np.append(counts[1:], 0) >= least
    enough[1:] |= (enough & follows)[:-1]
    return enough[back]


def _cuts(size: int, length: int, stride: int) -> list[int]:
    """Where segments of ``length`` start; the last one ends with the item."""
    return [*range(0, size - length, stride), size - length]


@dataclass
class Index:
    """One block of the benchmark, its segments and the places of its q-grams."""

    text: np.ndarray  # all items in a row
    owner: np.ndarray  # the item's number for each byte of it
    short: int  # so many segments are short; the long ones follow, both by their starts
    items: np.ndarray  # of each segment
    starts: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray
    least: np.ndarray  # shared q-grams that the edit budget leaves
    codes: np.ndarray  # distinct q-grams, sorted
    first: np.ndarray  # of each q-gram's places in at, with the end
    at: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], min_chars: int) -> Index | None:
        texts, short, long, begin = [], [], [], 0
        for item, text in rows:
            data = item_bytes(text)
            size = len(data)
            if size < min_chars:
                continue
            if size > QUOTE:
                short += [(item, begin + c, QUOTE) for c in _cuts(size, QUOTE, QUOTE_STRIDE)]
            length = size if size < SEGMENT + STRIDE else SEGMENT
            long += [(item, begin + c, length) for c in _cuts(size, length, STRIDE)]
            texts.append(data)
            begin += size
        if not texts:
            return None
        lengths = np.array([len(t) for t in texts])
        text = np.concatenate(texts)
        items, starts, sizes = np.array(short + long, np.int64).T
        edits = (sizes * EDIT_SHARE).astype(np.int64)
        at = _ranges(np.cumsum(lengths) - lengths, lengths - GRAM + 1)
        codes = grams(text)[at]
        order = np.argsort(codes, kind="stable")
        distinct, first = np.unique(codes[order], return_index=True)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[_slots(distinct)] = True
        return cls(
            text, np.repeat(np.arange(len(texts)), lengths), len(short), items, starts, sizes, edits,
            np.maximum(sizes - GRAM + 1 - edits * GRAM, 1),
            distinct, np.append(first, len(codes)), at[order], table,
        )

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and the first diagonals of the bands that share enough q-grams."""
        codes = grams(data)
        hits = np.flatnonzero(self.table[_slots(codes)])
        # Wherever a segment lies, hits are at least this dense.
        reach, least = int(self.sizes.max() + self.edits.max()), int(self.least.min())
        near = hits[least - 1 :] - hits[: max(0, len(hits) - least + 1)] < reach
        hits = hits[tx.covered(np.flatnonzero(near), np.flatnonzero(near) + least, len(hits))]
        place = np.minimum(np.searchsorted(self.codes, codes[hits]), len(self.codes) - 1)
        same = self.codes[place] == codes[hits]
        hits, place = hits[same], place[same]
        counts = self.first[place + 1] - self.first[place]
        at = self.at[_ranges(self.first[place], counts)]
        hits = np.repeat(hits, counts)
        # Bands twice as wide hold those of all segments of an item.
        bands = (len(data) + len(self.text)) // BAND + 2
        kept = _crowded(self.owner[at] * bands + (hits - at + len(self.text)) // BAND, least)
        hits, at = hits[kept], at[kept]

        half = BAND // 2
        bands = len(data) // half + 64
        keys = []
        for low, high in ((0, self.short), (self.short, len(self.starts))):
            starts = self.starts[low:high]
            first = np.searchsorted(starts + self.sizes[low:high], at + GRAM)
            counts = np.searchsorted(starts, at, "right") - first
            segment = low + _ranges(first, counts)
            diagonal = np.repeat(hits - at, counts) + self.starts[segment] + 2 * SEGMENT
            key = segment * bands + diagonal // half
            keys += [key, key - 1]
        keys, found = np.unique(np.concatenate(keys), return_counts=True)
        enough = found >= self.least[keys // bands]
        return keys[enough] // bands, (keys[enough] % bands) * half - 2 * SEGMENT

    def align(self, data: np.ndarray, low: np.ndarray, high: np.ndarray, segment: np.ndarray, diagonal: np.ndarray):
        """Edits, start and end of each segment's best place in its band, inside its document; longest segments first."""
        sizes, starts = self.sizes[segment], self.starts[segment]
        slack = int(self.edits[segment].max())
        width = BAND + 2 * slack + 1
        offset = np.arange(width, dtype=np.int32)
        unit = np.int32(1 << 12)  # a cost of one edit; below it, the diagonal where the alignment began
        cost = np.tile(offset, (len(segment), 1))
        best = np.full(len(segment), unit * unit)
        end = np.zeros(len(segment), np.int64)
        for i in range(sizes[0]):
            left = int(np.searchsorted(-sizes, -i))  # the others have ended
            place = (diagonal[:left] - slack + i)[:, None] + offset
            inside = (place >= low[:left, None]) & (place < high[:left, None])
            letter = self.text[starts[:left] + i, None]
            other = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0) != letter
            step = cost[:left] + unit * other
            step[:, :-1] = np.minimum(step[:, :-1], cost[:left, 1:] + unit)
            cost = np.minimum.accumulate(step - unit * offset, axis=1) + unit * offset
            done = np.flatnonzero(sizes[:left] == i + 1)
            at = cost[done].argmin(1)
            best[done] = cost[done, at]
            end[done] = diagonal[done] - slack + i + 1 + at
        return best // unit, diagonal - slack + best % unit, end

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item, start byte, end byte, edits) of every passage; overlapping ones are joined."""
        body, places = normal(data)
        edges = np.searchsorted(places, bounds)
        segment, diagonal = self.candidates(body)
        if not len(segment):
            return []
        order = np.argsort(-self.sizes[segment], kind="stable")
        segment, diagonal = segment[order], diagonal[order]
        middle = np.clip(diagonal + self.sizes[segment] // 2, 0, len(body) - 1)
        rows = np.searchsorted(edges, middle, "right") - 1
        low, high = edges[rows], edges[rows + 1]
        parts = [slice(i, i + ALIGNED) for i in range(0, len(segment), ALIGNED)]
        aligned = [self.align(body, low[p], high[p], segment[p], diagonal[p]) for p in parts]
        edits, start, end = map(np.concatenate, zip(*aligned, strict=True))
        good = edits <= self.edits[segment]
        places = np.append(places, len(data))
        found: list[tuple[int, int, int, int, list[int]]] = []
        for row, item, a, b, *cost in sorted(
            zip(
                rows[good].tolist(), self.items[segment[good]].tolist(),
                places[np.maximum(start, low)[good]].tolist(), places[np.minimum(end, high)[good]].tolist(),
                (-self.sizes[segment[good]]).tolist(), edits[good].tolist(), strict=True,
            )
        ):
            if found and found[-1][:2] == (row, item) and a <= found[-1][3]:
                last = found.pop()
                a, b, cost = last[2], max(b, last[3]), min(cost, last[4])  # the edits of the longest segment
            found.append((row, item, a, b, cost))
        return [(*passage, cost[1]) for *passage, cost in found]


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_chars: int = 40,
    keep: list[str] | None = None,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents with ``matches``: item, start, end (code points) and edits of each benchmark passage.

    Case and the kind of white space don't count.  A quote of 72 bytes of an item is
    found wherever it begins; an item of up to 64 bytes has to be there as a whole,
    but for its share of edits.  One under ``min_chars`` bytes (at least eight) has to
    stand there whole and unchanged, between word borders; a common word among the items
    will therefore be found in most texts.  Empty and null items are not looked for.
    A null text has no matches.  ``keep`` names the columns to return,
    by default all; a column ``matches`` of the input is replaced.
    """
    min_chars = max(min_chars, GRAM)
    names = [c for c in keep or docs.columns if c != "matches"]
    blocks: list[list[tuple[int, str]]] = [[]]
    held = 0
    rows = benchmark.where(benchmark[item_text].isNotNull()).select(item_id, item_text).distinct()
    for item, body in rows.toLocalIterator():
        blocks[-1].append((item, pc.utf8_lower(body).as_py()))
        held += len(body)
        if held > BLOCK_BYTES:
            blocks.append([])
            held = 0

    def passes(index: Index | None, short: ShortItems, columns: list[str], more: bool):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = short.automaton() if short.items else None
            for batch in batches:
                lists = batch.column("matches").to_pylist() if more else [[] for _ in range(batch.num_rows)]
                data, bounds = tx.text_bytes(pc.utf8_lower(batch.column(text)))
                for a, b in tx.chunks(bounds) if index or automaton else ():
                    part = data[bounds[a] : bounds[b]]
                    edges = bounds[a : b + 1] - bounds[a]
                    found = index.matches(part, edges) if index else []
                    if automaton:
                        found = [*found, *short.matches(automaton, part, edges)]
                    for row, item, start, end, edits in found:
                        points = lambda upto, row=row: int(((part[edges[row] : upto] & 0xC0) != 0x80).sum())
                        lists[a + row].append(
                            {"item_id": item, "start": points(start), "end": points(end), "edits": edits}
                        )
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(lists, pa.list_(_ARROW_MATCH))],
                    names=[*columns, "matches"],
                )

        return search

    docs = docs.select(*dict.fromkeys([*names, text]))
    for number, block in enumerate(blocks):
        columns = names if number == len(blocks) - 1 else [c for c in docs.columns if c != "matches"]
        schema = T.StructType([docs.schema[c] for c in columns] + [T.StructField("matches", T.ArrayType(MATCH))])
        docs = docs.mapInArrow(passes(Index.of(block, min_chars), ShortItems(block, min_chars), columns, number > 0), schema)
    return docs
