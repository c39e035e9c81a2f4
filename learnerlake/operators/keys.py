"""Pick rows by a set of keys without moving the rows that have none of them.

A join on the keys would shuffle and sort every row in full.  The keys' hashes are
first noted in a bit table of bounded size, which each task can hold.  A row whose bit
is not set has none of the keys and stays where it is; only the others are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each


def _place(columns: Sequence[str]) -> tuple[Column, Column]:
    """Word and bit of a key; as text, so that equal numbers of different types agree."""
    place = F.xxhash64(*[F.col(c).cast("string") for c in columns])
    return F.pmod(F.shiftright(place, 6), F.lit(WORDS)), place.bitwiseAND(63).cast("int")


def key_bits(keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The bit table of ``keys``; store it if several tables are to be split by it."""
    word, bit = _place(columns)
    return keys.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("__bit"))).alias("__bits")
    )


def split_by_bits(rows: DataFrame, bits: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key has its bit set, and the others; equal keys are always on one side."""
    word, bit = _place(columns)
    marked = rows.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    possible = F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))
    return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of ``keys``, and the rows that certainly have none."""
    return split_by_bits(rows, key_bits(keys, columns), columns)


def with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``."""
    return split_by_keys(rows, keys, [column])[0].join(keys, column, "left_semi").select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not in ``keys``, those without a value included."""
    possible, others = split_by_keys(rows, keys, [column])
    return others.unionByName(possible.join(keys, column, "left_anti"))
