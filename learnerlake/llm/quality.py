"""Quality rules: how much of a text is repetition, and the verdict on it.

Rolling hashes of several n-gram lengths mark every n-gram that a text holds
twice or more; the share of its word characters inside such n-grams, and
inside repeated lines, decides.  Each document is judged alone, so the work is
one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from learnerlake.llm import text as tx

#: Largest share of word characters allowed inside repeated n-grams, by words per n-gram.
NGRAM_LIMITS = {3: 0.70, 5: 0.40, 8: 0.35, 10: 0.30}
#: Largest share of word characters allowed inside lines that occurred before.
LINE_LIMIT = 0.30
#: Largest number of symbols per word.
SYMBOL_LIMIT = 0.20

SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "line_share": pa.float64(),
    "ngram_share": pa.float64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}


def repeated(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items have an equal in the same row."""
    key = hashes ^ tx.mix(rows)
    order = np.argsort(key)
    twin = key[order][1:] == key[order][:-1]
    found = np.zeros(len(key), bool)
    found[order[1:]] = twin
    found[order[:-1]] |= twin
    return found


def later_copies(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which items equal an earlier one of the same row."""
    key = hashes ^ tx.mix(rows)
    order = np.argsort(key, kind="stable")
    found = np.zeros(len(key), bool)
    found[order[1:]] = key[order][1:] == key[order][:-1]
    return found


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text in one chunk."""
    n = len(bounds) - 1
    total = lambda rows, weights=None: np.bincount(rows, weights, minlength=n)[:n]
    starts, ends = tx.word_spans(data, bounds)
    rows = np.searchsorted(bounds, starts, "right") - 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    words, word_chars = total(rows), total(rows, chars)

    found = tx.span_hashes(data, starts, ends)
    shares, repeat_words = np.zeros(n), np.zeros(n)
    bad = np.zeros(n, bool)
    # A repeated n-gram starts with a repeated shorter one, so each length
    # looks only at the places that the length before left over.
    places = None
    for width, limit in sorted(NGRAM_LIMITS.items()):
        whole = np.flatnonzero(tx.same_row(rows, width))
        places = whole if places is None else places[np.isin(places, whole, assume_unique=True)]
        hashes = tx.window_hashes(found, width)
        places = places[repeated(rows[places], hashes[places])] if len(places) else places
        inside = tx.covered(places, places + width, len(rows))
        share = total(rows, chars * inside) / np.maximum(word_chars, 1)
        shares = np.maximum(shares, share)
        bad |= share > limit
        if width == 8:
            repeat_words = total(rows, inside)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    line_rows = np.sort(np.concatenate((np.arange(n), np.searchsorted(bounds, breaks, "right") - 1)))
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (line_rows == np.append(line_rows[1:], -1))
    at = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = at[1] > at[0]
    copies = np.zeros(len(line_starts), bool)
    copies[filled] = later_copies(
        line_rows[filled], tx.span_hashes(data, line_starts[filled], line_ends[filled])
    )
    before = np.concatenate(([0], np.cumsum(chars)))
    line_share = total(line_rows, (before[at[1]] - before[at[0]]) * copies) / np.maximum(word_chars, 1)

    symbols = total(np.searchsorted(bounds, np.flatnonzero(SYMBOLS[data]), "right") - 1)
    failed = (words < 20) | (100 * repeat_words > 30 * words)
    bad |= (line_share > LINE_LIMIT) | (symbols > SYMBOL_LIMIT * words)
    return {
        "n_words": words,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": total(line_rows, copies),
        "n_repeat_words": repeat_words,
        "line_share": line_share,
        "ngram_share": shares,
        "base_failed": failed,
        "kept": ~failed & ~bad,
    }


def quality_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its measures and verdict (``MEASURES``).

    A null text counts as empty; texts under 20 words fail.  Columns of the
    input with the name of a measure are replaced.  Rows are judged one by one,
    so repeated rows get equal verdicts and an empty table stays empty.
    """
    kept = [f for f in docs.schema.fields if f.name not in MEASURES]
    schema = T.StructType(kept + [
        T.StructField(name, {pa.int64(): T.LongType(), pa.float64(): T.DoubleType()}.get(kind, T.BooleanType()))
        for name, kind in MEASURES.items()
    ])
    names = [f.name for f in kept]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = tx.text_bytes(batch.column(text))
            parts = [
                measure(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                for a, b in tx.chunks(bounds)
            ]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in names]
                    + [
                        pa.array(np.concatenate([p[name] for p in parts]).astype(kind.to_pandas_dtype()), kind)
                        for name, kind in MEASURES.items()
                    ],
                    names=names + list(MEASURES),
                )

    return docs.mapInArrow(judge, schema)
