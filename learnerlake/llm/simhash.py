"""SimHash near-duplicates by exact comparison of fingerprint tiles.

All texts with one fingerprint are one point.  Points are dealt into tiles of
equal population count; two tiles are compared only if their counts differ by
no more than the radius, and within a pair of tiles the counts of the four
16-bit quarters rule out most blocks in the same way.  What is left is compared
exactly, by exclusive-or and bit counts on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import text as tx
from learnerlake.llm.components import connected_components
from learnerlake.session import run_dir

#: Fingerprints in a tile at most, on average.
TILE = 50_000
#: Pairs compared in one array operation.
BLOCK = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def chunk_fingerprints(data: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """SimHash of each text over its word shingles."""
    n = len(bounds) - 1
    starts, ends = tx.word_spans(data, bounds)
    found = np.zeros(n, np.uint64)
    if not len(starts):
        return found
    # Words again, with one space after each.
    sizes = ends - starts + 1
    to = np.cumsum(sizes)
    at = to - sizes
    joined = _LOWER[data[np.minimum(np.repeat(starts - at, sizes) + np.arange(to[-1]), len(data) - 1)]]
    joined[to - 1] = 32
    rows = np.searchsorted(bounds, starts, "right") - 1
    words = np.bincount(rows, minlength=n)
    shingles = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    first = np.cumsum(words) - words
    inner = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    begin = np.repeat(first, shingles) + inner
    last = np.minimum(begin + width, np.repeat(first + words, shingles)) - 1
    buffer, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[a:b], 42) for a, b in zip(at[begin].tolist(), (to[last] - 1).tolist(), strict=True)],
        "<u8",
    )
    filled = np.flatnonzero(shingles)
    ones = np.zeros((len(filled), 64), np.int64)
    cuts = (np.cumsum(shingles) - shingles)[filled]
    for k in range(8):  # a byte of the hash at a time
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8)[:, k : k + 1], axis=1, bitorder="little")
        ones[:, 8 * k : 8 * k + 8] = np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    marks = 2 * ones > shingles[filled, None]
    found[filled] = np.packbits(marks, axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a long with the 64 bits.

    A text with fewer words than a shingle is one shingle; one without words,
    or null, has fingerprint zero.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = tx.text_bytes(batch.column(1))
            parts = [
                chunk_fingerprints(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], shingle)
                for a, b in tx.chunks(bounds)
            ]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(parts).view(np.int64))], ["doc_id", "fingerprint"]
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(fold, f"doc_id {kind}, fingerprint long")


class Forest:
    """Groups of linked places; takes memory in proportion to the places, not to the links."""

    def __init__(self, size: int):
        self.up = np.arange(size)

    def roots(self, places: np.ndarray) -> np.ndarray:
        """The smallest place of each one's group."""
        found = self.up[places]
        while ((above := self.up[found]) != found).any():
            found = above
        self.up[places] = found
        return found

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.up, np.maximum(a, b), np.minimum(a, b))


class Blocks:
    """Points sorted by the population counts of their quarters."""

    def __init__(self, points: np.ndarray):
        counts = np.bitwise_count(points.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        key = counts @ np.array([1 << 15, 1 << 10, 1 << 5, 1])
        self.order = np.argsort(key, kind="stable")
        self.begin = np.flatnonzero(np.diff(key[self.order], prepend=-1))
        self.end = np.append(self.begin[1:], len(points))
        self.counts = counts[self.order[self.begin]]
        self.block = np.repeat(np.arange(len(self.begin)), self.end - self.begin)


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits, one for each place at most."""
    every = left if right is None else np.concatenate((left, right))
    shift = 0 if right is None else len(left)
    forest, mine, others = Forest(len(every)), Blocks(left), Blocks(every[shift:])
    there_all = shift + others.order
    points = every[there_all]
    for k, counts in enumerate(mine.counts):
        near = np.abs(others.counts - counts).sum(1) <= radius
        if right is None:
            near[:k] = False
        there = np.flatnonzero(near[others.block])
        if not len(there):
            continue
        here = mine.order[mine.begin[k] : mine.end[k]]
        step = max(1, BLOCK // len(there))
        for i in range(0, len(here), step):
            apart = np.bitwise_count(every[here[i : i + step], None] ^ points[there])
            a, b = np.nonzero(apart <= radius)
            forest.link(here[i + a], there_all[there[b]])
    roots = forest.roots(np.arange(len(every)))
    linked = np.flatnonzero(roots != np.arange(len(every)))
    return every[linked], every[roots[linked]]


def fingerprint_links(points: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    points = points.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in points.groupBy("ones").count().collect()}  # 65 rows at most
    parts = [-(-sizes.get(ones, 0) // tile) for ones in range(65 + radius)]
    dealt = F.array(*[F.lit(n) for n in parts])
    tiles = (
        points.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.greatest(dealt[F.col("ones")], F.lit(1))).cast("int"))
        .groupBy("ones", "part")
        .agg(F.collect_list("fingerprint").alias("points"))
    )
    # A tile meets itself, the later tiles of its own count, and those of the next counts.
    pairs = [
        f"flatten(transform(sequence({low}, {high}), o -> transform("
        f"filter(sequence(0, greatest(parts[o] - 1, 0)), p -> o >= 0 AND p < parts[o] AND (o != ones OR p {same} part)), "
        f"p -> {key})))"
        for low, high, same, key in (
            ("ones", f"ones + {radius}", ">=", "struct(ones AS o1, part AS p1, o AS o2, p AS p2)"),
            (f"greatest(ones - {radius}, 0)", "ones", "<", "struct(o AS o1, p AS p1, ones AS o2, part AS p2)"),
        )
    ]
    tiles = tiles.withColumn("parts", dealt)
    sent = tiles.select(F.explode(F.expr(pairs[0])).alias("pair"), F.lit(0).alias("side"), "points").unionAll(
        tiles.select(F.explode(F.expr(pairs[1])).alias("pair"), F.lit(1).alias("side"), "points")
    )

    def compare(table: pa.Table) -> pa.Table:
        sides = dict(zip(table["side"].to_pylist(), table["points"].combine_chunks(), strict=True))
        sides = {k: np.asarray(v.values).view(np.uint64) for k, v in sides.items()}
        a, b = tile_links(sides[0], sides.get(1), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("pair").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints are always linked, also those of texts without words.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    fingerprints(docs, shingle, doc_id, text).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    components = connected_components(fingerprint_links(points, radius))
    grouped = points.join(components, points["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
