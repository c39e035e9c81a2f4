"""Phrases whose words occur together far more often than by chance, per language.

A phrase scores ``1000 * a * n / (l * r)`` at its weakest cut: ``a``, ``l`` and
``r`` count the phrase and the parts before and after the cut, ``n`` all words.
As no phrase is more frequent than a part of it, every phrase that begins or ends
with a word seen ``f`` times scores at most ``1000 * n / f``.  So phrases grow
from the rarest words on: more frequent words of a language wait in the frontier
until they can still matter beside the scores found so far, most often never.

Words and word pairs that are too rare to be part of a result are passed over by
means of bitmaps of fixed size.  Their false hits cost time, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import text as tx
from learnerlake.llm.passages import spaced
from learnerlake.llm.windows import ranges
from learnerlake.session import run_dir

#: Text whose words a task counts at a time.
COUNT_BYTES = 12_000_000
#: Size of a bitmap, as a power of two of its bits (4 MB).
BITMAP = 25
#: Phrases grow first from words at most so many times as frequent as a phrase must be.
FIRST_WORDS = 10

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CUT = np.zeros(256, bool)
_CUT[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_CUT
_WORD[[9, 32]] = False


@dataclass
class Words:
    """All words of some texts; ``key`` tells words and languages apart, ``piece`` the stretches that phrases stay in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    piece: np.ndarray
    row: np.ndarray

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        """The texts of phrases of ``width`` words, one space between them."""
        at = ranges(first, np.full(len(first), width))
        body, to = spaced(self.data, self.start[at], self.end[at])
        last = to[width - 1 :: width]
        keep = np.ones(len(body), bool)
        keep[last - 1] = False
        bounds = np.append(0, last - np.arange(1, len(first) + 1)).astype("<i4")
        return pa.StringArray.from_buffers(
            len(first), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(body[keep]))
        )


def words_of(langs: list[str], data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of some texts, found in parts that end between two words."""
    data = _LOWER[data]
    text_start = np.zeros(len(data) + 1, bool)
    text_start[bounds] = True
    free = ~_WORD[data] | text_start[:-1]
    codes = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
    code = np.array([codes[lang] for lang in langs], np.uint64)
    found, pieces, a = [], 0, 0
    while a < len(data):
        b = a + tx.CHUNK_BYTES
        b = b + int(np.argmax(free[b:])) if b < len(data) and free[b:].any() else len(data)
        part = data[a:b]
        inside, opened = _WORD[part], text_start[a:b]
        before = np.append(False, inside[:-1])
        start = np.flatnonzero(inside & (~before | opened))
        after = np.append(inside[1:] & ~opened[1:], False)
        end = np.flatnonzero(inside & ~after) + 1
        piece = pieces + np.cumsum(_CUT[part] | opened)
        row = np.searchsorted(bounds, a + start, "right") - 1
        key = tx.mix(tx.span_hashes(part, start, end) ^ code[row])
        found.append((a + start, a + end, key, piece[start], row))
        pieces, a = int(piece[-1]), b
    empty = [np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.int64)]
    return Words(data, *(np.concatenate(x) for x in zip(*(found or [empty]), strict=True)))


def held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    bit = keys >> np.uint64(64 - BITMAP)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``key`` values set, put together by Spark."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP)
    slots = keys.select(
        F.shiftright(bit, 6).cast("int").alias("slot"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP}) & 63 AS int))").alias("bit")
    )
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()  # 2 ** 19 rows at most
    bitmap = np.zeros(1 << BITMAP - 6, np.uint64)
    bitmap[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal keys together, where each group begins there, and its size."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return order, first, np.diff(first, append=len(keys))


def mapped(docs: DataFrame, count: Callable[[list[str], Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` makes of the words of (lang, text), a bounded number of texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.smaller(batches, COUNT_BYTES):
            langs = batch.column(0).to_pylist()
            words = words_of(langs, *tx.text_bytes(batch.column(1)))
            if len(words.key):
                yield from count(langs, words)

    return docs.mapInArrow(run, schema)


def count_words(langs: list[str], words: Words) -> Iterator[pa.RecordBatch]:
    order, first, counts = grouped(words.key)
    at = order[first]
    lang = pa.array([langs[r] for r in words.row[at].tolist()], pa.string())
    columns = [lang, words.phrases(at, 1), pa.array(counts), pa.array(words.key[at].view(np.int64))]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "key"])


def pairs_in(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, whether it and the next one are frequent words of one piece; and a key for the two."""
    good = held(frequent, words.key)
    good = good[:-1] & good[1:] & (words.piece[:-1] == words.piece[1:])
    return good, tx.window_hashes(words.key, 2)


def count_phrases(
    langs: list[str], words: Words, pairs: np.ndarray, live: np.ndarray, known: np.ndarray, longest: int
) -> Iterator[pa.RecordBatch]:
    """Phrases of frequent pairs that begin or end with a ``live`` word, but not with a ``known`` one.

    With each count go the least and greatest key of the words before and after;
    they are equal only if it is always the same word.
    """
    key, piece = words.key.view(np.int64), np.concatenate(([-1], words.piece, [-1]))
    good = pairs
    for width in range(2, longest + 1):
        if width > 2:
            good = good[:-1] & pairs[width - 2 :]
        ends = slice(width - 1, None)
        wanted = good & (live[: len(good)] | live[ends]) & ~(known[: len(good)] | known[ends])
        at = np.flatnonzero(wanted)
        if not len(at):
            continue
        name = np.zeros(len(at), np.uint64)
        for shift in range(width):
            name = tx.mix(name ^ words.key[at + shift])
        order, first, counts = grouped(name)
        at = at[order]
        columns = []
        for there, same in (
            (at - 1, piece[at] == piece[at + 1]),
            (at + width, piece[at + width + 1] == piece[at + width]),
        ):
            neighbour = key[np.clip(there, 0, len(key) - 1)]
            columns.append(np.minimum.reduceat(np.where(same, neighbour, LOWEST), first))
            columns.append(np.maximum.reduceat(np.where(same, neighbour, HIGHEST), first))
        at = at[first]
        lang = pa.array([langs[r] for r in words.row[at].tolist()], pa.string())
        columns = [lang, words.phrases(at, width), pa.array(counts), *map(pa.array, columns)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "before0", "before1", "after0", "after1"])


def scored(known: DataFrame, totals: DataFrame, longest: int) -> DataFrame:
    """The phrases that no longer one replaces, with their weakest cut.

    A phrase with a part that is not counted yet is left out.
    """
    phrases = known.where("size > 1 AND NOT inner")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"), "size").select(
        "lang", "phrase", "a", "size", "w", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "size", "cut",
        F.expr("array_join(slice(w, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(w, cut + 1, size), ' ')").alias("right"),
    )
    part = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.join(totals.select("lang", F.col("n").alias("n")), "lang")
    whole = lambda name: f"cast({name} AS decimal(15,0))"
    score = F.expr(f"(1000 * ({whole('a')} * {whole('n')})) div ({whole('l')} * {whole('r')})")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"), F.count("*").alias("cuts"), F.first("size").alias("size")
    )
    return weakest.where("cuts = size - 1").select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")


def mine_phrases(
    docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 to ``longest`` words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; words are what spaces and tabs part.  Phrases stay within a piece and
    must occur ``min_count`` times, repeats in one text included.  A phrase that
    occurs only as part of one longer phrase gives way to it.  Ties go to the more
    frequent phrase, then to the smaller in byte order.

    A null language reads as ``und``; null and empty texts have no words.  Repeated
    rows count each time.  A very long text takes about 50 times ``text.CHUNK_BYTES``
    plus six times its own size in memory.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := f"{folder}/{name}")
        return spark.read.parquet(path)

    words = mapped(docs, count_words, "lang string, phrase string, n long, key long")
    words = stored(words.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("n").cast("long").alias("n"), F.max("n").alias("most")), "totals")
    frequent = words.where(F.col("n") >= min_count)
    word_bits = spark.sparkContext.broadcast(bitmap_of(frequent))

    def count_pairs(_: list[str], found: Words) -> Iterator[pa.RecordBatch]:
        good, keys = pairs_in(found, word_bits.value)
        keys, counts = np.unique(keys[good], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    pairs = mapped(docs, count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pair_bits = spark.sparkContext.broadcast(bitmap_of(pairs.where(F.col("n") >= min_count)))

    known = frequent.select("lang", "phrase", "n", F.lit(1).alias("size"), F.lit(False).alias("inner"))
    # Words above a language's limit wait in the frontier.
    whole = {r["lang"]: r for r in totals.collect()}
    limits, earlier, step = dict.fromkeys(whole, FIRST_WORDS * min_count), None, 0
    while True:
        limit = spark.createDataFrame(list(limits.items()), "lang string, most long")
        live = spark.sparkContext.broadcast(bitmap_of(frequent.join(limit, "lang").where("n <= most")))

        def grow(langs: list[str], found: Words, live=live, earlier=earlier) -> Iterator[pa.RecordBatch]:
            good, keys = pairs_in(found, word_bits.value)
            good[good] = held(pair_bits.value, keys[good])
            known = held(earlier.value, found.key) if earlier else np.zeros(len(found.key), bool)
            yield from count_phrases(langs, found, good, held(live.value, found.key), known, longest)

        sides = "before0 long, before1 long, after0 long, after1 long"
        grown = mapped(docs, grow, f"lang string, phrase string, n long, {sides}").groupBy("lang", "phrase").agg(
            F.sum("n").alias("n"), F.min("before0"), F.max("before1"), F.min("after0"), F.max("after1")
        )
        grown = grown.toDF("lang", "phrase", "n", "b0", "b1", "a0", "a1").where(F.col("n") >= min_count)
        size = F.size(F.split("phrase", " "))
        inner = (size < longest) & ((F.col("b0") == F.col("b1")) | (F.col("a0") == F.col("a1")))
        known = known.unionByName(
            stored(grown.select("lang", "phrase", "n", size.alias("size"), inner.alias("inner")), f"grown-{step}")
        )
        ranked = scored(known, totals, longest).selectExpr(
            "lang", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank",
            "phrase", "a", "l", "r", "n", "score",
        )
        best = stored(ranked.where(F.col("rank") <= top), f"best-{step}")
        last = {r["lang"]: r["score"] for r in best.where(F.col("rank") == top).select("lang", "score").collect()}
        wider = {}
        for name, total in whole.items():
            # A word seen f times can still matter if 1000 * n / f reaches the last score.
            reach = 1000 * total["n"] // max(last[name], 1) if name in last else total["most"]
            if limits[name] < min(reach, total["most"]):
                wider[name] = reach
        if not wider:
            return best
        limits, earlier, step = limits | wider, live, step + 1
