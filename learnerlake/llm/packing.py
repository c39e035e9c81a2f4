"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are tokenised and cut into pieces once, and the pieces stored.  How many
there are of each length is all that packing needs to know, so it is planned for
the whole table at once from these few counts, and each piece finds its place by
its number among those of its length.  Large-item matching comes first: a sequence
holds at most two pieces above a third of its length, so these are paired
greedily, the largest with the largest that fits.  Smaller pieces then go to the
tightest gap left, largest first.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnerlake.llm import text as tx
from learnerlake.session import run_dir

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])
#: Pieces before they have a place: ``number`` counts those of one length in a task's part.
_LOOSE = T.StructType(
    [PIECES[c] for c in ("doc_id", "piece", "start", "length", "ids")]
    + [T.StructField("part", T.IntegerType()), T.StructField("number", T.LongType())]
)
_PLACE = T.StructType([PIECES["sequence_id"], PIECES["offset"]])


#: How byte-level vocabularies of this family cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Vocabulary:
    """A byte-level vocabulary of ranked tokens, with the bytes each id stands for."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.width = np.zeros(len(ranks) + 1, np.int64)
        self.width[list(ranks.values())] = list(map(len, ranks))
        self.width[-1] = len(END_OF_TEXT)

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each after a space, in a row, and how many each has."""
        joined = self.ids(" ".join(["", *words.to_pylist()]))
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) + 1)
        return joined, np.diff(np.searchsorted(np.cumsum(self.width[joined]), ends, "right"), prepend=0)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each worker process."""
    return Vocabulary(path)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def tokenize(tokens: Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every text, as the tokenizer gives them for the whole text.

    Byte-level tokenizers cut a text before each space that a word follows and
    treat what lies between alone.  So every distinct word is tokenised once for
    the batch.  A text where a space stands among other white space, which such
    tokenizers group by longer rules, is tokenised whole.
    """
    column = column.fill_null("")
    words = pc.split_pattern(column, " ")
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(column)), counts)
    first = np.zeros(len(codes), bool)
    first[np.cumsum(counts) - counts] = True
    odd = pc.match_substring_regex(coded.dictionary, r"^($|[\s\x1c-\x1f\x85]|\p{Z})").to_numpy(zero_copy_only=False)
    whole = np.zeros(len(column), bool)
    whole[rows[odd[codes] & (~first | (counts[rows] > 1))]] = True

    inner_ids, found = tokens.each(coded.dictionary.filter(pa.array(~odd)))
    inner_sizes = np.zeros(len(odd), np.int64)
    inner_sizes[~odd] = found
    leads = np.flatnonzero(first)
    lead_words = coded.dictionary.take(pa.array(codes[leads]))
    lead_ids = [tokens.ids((column if w else lead_words)[r].as_py()) for r, w in enumerate(whole)]
    lead_sizes = np.fromiter(map(len, lead_ids), np.int64, len(leads))
    pool = np.concatenate((inner_ids, *lead_ids))
    sizes = inner_sizes[codes]
    starts = (np.cumsum(inner_sizes) - inner_sizes)[codes]
    sizes[whole[rows]] = 0
    sizes[leads] = lead_sizes
    starts[leads] = len(inner_ids) + np.cumsum(lead_sizes) - lead_sizes
    return pool[_ranges(starts, sizes)], np.bincount(rows, sizes, minlength=len(column)).astype(np.int64)


@dataclass
class Plan:
    """Places for all pieces, in runs of pieces of one length that fill like gaps of successive sequences."""

    keys: np.ndarray  # length and the number of the run's first piece, rising
    sequence: np.ndarray  # where the run begins
    offset: np.ndarray
    each: np.ndarray  # pieces of the run that a sequence takes

    @classmethod
    def of(cls, counts: dict[int, int], capacity: int) -> Plan:
        """A plan for so many pieces of each length that uses few sequences."""
        left = {n: c for n, c in counts.items() if c}
        used = dict.fromkeys(left, 0)
        runs: list[tuple[int, int, int, int]] = []
        gaps: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence and how many follow
        rooms: list[int] = []
        total = 0

        def put(size: int, first: int, room: int, many: int, each: int = 1) -> int:
            runs.append((size << 40 | used[size], first, capacity - room, each))
            used[size] += many * each
            left[size] -= many * each
            return room - size * each

        def leave(room: int, first: int, many: int) -> None:
            if room and many:
                if room not in gaps:
                    gaps[room] = []
                    insort(rooms, room)
                gaps[room].append((first, many))

        large = sorted(n for n in left if 3 * n > capacity)
        for size in reversed(large):
            while left[size]:
                fits = (n for n in reversed(large) if n <= min(size, capacity - size) and left[n] > (n == size))
                other = next(fits, None)
                many = left[size] if other is None else left[size] // 2 if other == size else min(left[size], left[other])
                room = put(size, total, capacity, many)
                if other is not None:
                    room = put(other, total, room, many)
                leave(room, total, many)
                total += many
        for size in sorted((n for n in left if 3 * n <= capacity), reverse=True):
            while left[size]:
                at = bisect_left(rooms, size)
                if at == len(rooms):
                    room, first, there = capacity, total, -(-left[size] // (capacity // size))
                    total += there
                else:
                    room = rooms[at]
                    first, there = gaps[room].pop()
                    if not gaps[room]:
                        del gaps[room], rooms[at]
                each = min(room // size, left[size])
                many = min(there, left[size] // each)
                leave(put(size, first, room, many, each), first, many)
                leave(room, first + many, there - many)
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given each one's number among those of its length."""
        keys = lengths.astype(np.int64) << 40 | numbers
        run = np.searchsorted(self.keys, keys, "right") - 1
        sequence, place = np.divmod(keys - self.keys[run], self.each[run])
        return self.sequence[run] + sequence, self.offset[run] + place * lengths


def numbered(lengths: np.ndarray) -> np.ndarray:
    """The number of each piece among those of its length."""
    order = np.argsort(lengths, kind="stable")
    counts = np.unique(lengths, return_counts=True)[1]
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = _ranges(np.zeros(len(counts), np.int64), counts)
    return numbers


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there, using few sequences."""
    counts = dict(enumerate(np.bincount(lengths).tolist()))
    return Plan.of(counts, capacity).places(lengths, numbered(lengths))


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece; only a long document's first may be short."""
    counts = np.maximum(-(-sizes // capacity), 1)
    rows = np.repeat(np.arange(len(sizes)), counts)
    piece = _ranges(np.zeros(len(sizes), np.int64), counts)
    lead = sizes - (counts - 1) * capacity
    start = np.where(piece > 0, lead[rows] + (piece - 1) * capacity, 0)
    return rows, piece, start, np.where(piece > 0, capacity, lead[rows])


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of all documents with their token ids and places (``PIECES``).

    A document is its token ids and ``end_id``; a null text has only the latter.
    One longer than ``capacity`` is cut.  ``ids`` holds little-endian unsigned
    32-bit numbers.  ``tokenizer`` is a file of ranked byte-level tokens, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names; every
    executor needs it at that path.  Sequences are numbered from 0 without gaps.
    Repeated rows are packed as often as they occur.  The pieces are stored in the
    shared folder before they get their places.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def loose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen = vocabulary(path), np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            bounds = tx.text_bytes(batch.column(1))[1]
            for a, b in tx.chunks(bounds, 16 * tx.CHUNK_BYTES):
                ids, sizes = tokenize(tokens, batch.column(1).slice(a, b - a))
                sizes = sizes + 1
                closed = np.full(sizes.sum(), end_id, "<u4")
                keep = np.ones(len(closed), bool)
                keep[np.cumsum(sizes) - 1] = False
                closed[keep] = ids
                row, piece, start, length = cut(sizes, capacity)
                ends = np.append(0, np.cumsum(length * 4)).astype(np.int64)
                body = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(closed)]
                )
                names = batch.column(0).slice(a, b - a).cast(pa.int64()).take(pa.array(row))
                number = seen[length] + numbered(length)
                seen += np.bincount(length, minlength=capacity + 1)
                numbers = [pa.array(np.full(len(length), part, np.int32)), pa.array(number)]
                columns = [names, *map(pa.array, (piece.astype(np.int32), start, length)), body.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *numbers], _LOOSE.names)

    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    docs.select(doc_id, text).mapInArrow(loose, _LOOSE).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    pieces.groupBy("part", "length").count().write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    plan = Plan.of(dict(counts.groupBy("length").agg(F.sum("count")).collect()), capacity)  # a row for each length

    @F.arrow_udf(_PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.places(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(f) for f in found], _PLACE.names)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # Small beside the pieces, whose ids would have to be shuffled otherwise.
    found = pieces.join(F.broadcast(firsts), ["part", "length"])
    found = found.withColumn("place", place("length", F.col("first") + F.col("number")))
    return found.select("doc_id", "piece", "start", "length", "place.sequence_id", "place.offset", "ids")
