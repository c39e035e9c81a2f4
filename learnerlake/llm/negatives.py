"""Hard negatives for training embeddings: the closest rows of other labels, but not too close.

Each anchor looks for rows whose score with it, the inner product, lies in given
windows.  This is a threshold join.  In a block of rows, an index lists a row under
its leading dimensions only: the others are left out once the norm of what remains
can't lift a score to the threshold.  Partial scores are added up over the index,
hopeless rows are dropped by their remaining norms on the way, and only what is left
is scored in full.  The threshold starts high and is lowered until the windows are full.

Components become integers first, so scores are exact and do not depend on the order
of additions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import vectors
from learnerlake.session import run_dir

#: Rows and anchors that meet in one task.
ROWS, ANCHORS = 40_000, 4_000
#: Rows and anchors compared in one array operation.
BLOCK = (4_000, 500)
#: Dimensions added up between two looks at the remaining norms.
STEP = 16

LOWEST, HIGHEST = -(1 << 62), 1 << 62


class Index:
    """A block of rows, ready for threshold searches."""

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(-np.square(points).sum(0), kind="stable")
        self.points = points[:, self.order]
        self.left = self._left(self.points)

    @staticmethod
    def _left(points: np.ndarray) -> np.ndarray:
        """The norm of what follows after each step of dimensions, rounded up."""
        squares = np.square(points)
        starts = range(0, points.shape[1], STEP)
        return np.sqrt([squares[:, k:].sum(1) for k in starts] + [np.zeros(len(points))]) * (1 + 1e-9)

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair (anchor, row, score) with a score of at least ``least`` of the anchor."""
        anchors = anchors[:, self.order]
        left = self._left(anchors)
        # Steps that a row is listed under: those before its norm is too small for any anchor.
        listed = (self.left[:-1] * left[0].max() >= least.min()).sum(0)
        rows = np.argsort(-listed, kind="stable")
        counts = -listed[rows]
        rows = rows[: np.searchsorted(counts, 0)]
        partial = np.zeros((len(anchors), len(rows)))
        for step in range(len(self.left) - 1):
            reach = int(np.searchsorted(-listed[rows], -step))
            dims = slice(step * STEP, (step + 1) * STEP)
            partial[:, :reach] += anchors[:, dims] @ self.points[rows[:reach], dims].T
            after = np.minimum(listed[rows], step + 1)
            hope = (partial + left[after].T * self.left[after, rows] >= least[:, None]).any(0)
            if hope.mean() < 0.7:
                rows, partial = rows[hope], partial[:, hope]
        after = listed[rows]
        a, b = np.nonzero(partial + left[after].T * self.left[after, rows] >= least[:, None])
        row, scores = rows[b], np.zeros(len(a), np.int64)
        whole, others = self.points.astype(np.int64), anchors.astype(np.int64)
        for k in range(0, len(a), 100_000):
            part = slice(k, k + 100_000)
            scores[part] = np.einsum("ij,ij->i", others[a[part]], whole[row[part]])
        good = scores >= least[a]
        return a[good], row[good], scores[good]


def first_in(groups: np.ndarray, count: int) -> np.ndarray:
    """Which items are among the first ``count`` of their group; groups lie together."""
    start = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(start, np.diff(start, append=len(groups))) < count


def fill(
    index: Index,
    ids: np.ndarray,
    anchors: np.ndarray,
    lows: np.ndarray,
    tops: np.ndarray,
    count: int,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """The first ``count`` rows in each window of each anchor, as (anchors, window, rows, scores)."""
    size = len(index.points)
    # Scores with some rows tell where to start.
    some = index.points[:: max(1, size // 256)]
    guide = np.sort(anchors[:, index.order] @ some.T, axis=1)[:, ::-1]
    needed = lows <= tops
    reach = np.where(needed, tops, HIGHEST).min(1)
    skipped = (guide > reach[:, None]).sum(1)
    floor = np.where(needed, lows, HIGHEST).min(1)
    more = 1 + 2 * count * guide.shape[1] // size
    open_anchors = np.flatnonzero(needed.any(1))
    while len(open_anchors):
        place = skipped[open_anchors] + more
        least = np.where(place < guide.shape[1], guide[open_anchors, np.minimum(place, guide.shape[1] - 1)], LOWEST)
        least = np.maximum(np.minimum(least, reach[open_anchors]), floor[open_anchors])
        a, row, score = index.above(anchors[open_anchors], least)
        good = allowed(open_anchors[a], row)
        a, row, score = a[good], row[good], score[good]
        order = np.lexsort((ids[row], -score, a))
        a, row, score = a[order], row[order], score[order]
        full, found = np.ones(len(open_anchors), bool), []
        for window in range(lows.shape[1]):
            low, top = lows[open_anchors, window], tops[open_anchors, window]
            inside = np.flatnonzero((score >= low[a]) & (score <= top[a]))
            inside = inside[first_in(a[inside], count)]
            full &= (np.bincount(a[inside], minlength=len(full)) >= count) | (least <= low) | (low > top)
            found.append(inside)
        for window, inside in enumerate(found):
            inside = inside[full[a[inside]]]
            yield open_anchors[a[inside]], window, row[inside], score[inside]
        open_anchors, more = open_anchors[~full], 4 * more


def searched(anchors: pa.Table, rows: pa.Table, count: int, same_label: bool) -> pa.Table:
    """What a block of rows has for the windows of a block of anchors."""
    read = lambda table, name: table[name].combine_chunks()
    points = lambda table: np.frombuffer(b"".join(table["point"].to_pylist()), "<f8").reshape(len(table), -1)
    found = []
    if len(anchors) and len(rows):
        mine, ids = points(anchors), read(rows, "id").to_numpy()
        own = read(anchors, "id").to_numpy()
        lows, tops = (read(anchors, name).flatten().to_numpy().reshape(len(anchors), -1) for name in ("lows", "tops"))
        # Labels of both sides as numbers.
        labels = pa.concat_arrays([read(anchors, "label"), read(rows, "label")]).dictionary_encode().indices.to_numpy()
        label, labels = labels[: len(anchors)], labels[len(anchors) :]
        theirs = points(rows)
        # Positives only meet their own label.
        groups = [(np.flatnonzero(label == k), np.flatnonzero(labels == k)) for k in np.unique(label)]
        for a, b in groups if same_label else [(np.arange(len(anchors)), np.arange(len(rows)))]:
            for j in range(0, len(b), BLOCK[0]):
                there = b[j : j + BLOCK[0]]
                index = Index(theirs[there])
                for i in range(0, len(a), BLOCK[1]):
                    here = a[i : i + BLOCK[1]]
                    allowed = lambda x, y, here=here, there=there: (
                        own[here[x]] != ids[there[y]] if same_label else label[here[x]] != labels[there[y]]
                    )
                    for x, window, y, score in fill(
                        index, ids[there], mine[here], lows[here], tops[here], count, allowed
                    ):
                        found.append((own[here[x]], np.full(len(x), window), ids[there[y]], score))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor", "slot", "id", "score"), columns, strict=True)))


def hard_negatives(
    frame: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every row for which ``anchors`` holds gets as positives the ``positives`` rows of
    its own label with the highest scores, and for each of them the first ``negatives``
    rows of other labels whose score is between the two percentages ``window`` of the
    positive's.  Where fewer exist, all are returned.  Higher scores come first, then
    smaller ids.  A score is the inner product of ``floor(scale * component)``; it must
    fit 62 bits.

    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite number, take no part.  Shorter vectors count as if zeros followed.  Of
    rows with one id, the one with the smallest label and vector counts.
    """
    spark = frame.sparkSession
    folder = run_dir(spark, "hard-negatives")
    dims = vectors.width(frame, vector)
    kinds = {c: frame.schema[c].dataType.simpleString() for c in (vec_id, label)}

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := f"{folder}/{name}")
        return spark.read.parquet(path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, whole = vectors.matrix(batch.column(2), dims)
            whole &= batch.column(0).is_valid().to_numpy(False) & batch.column(1).is_valid().to_numpy(False)
            chosen = pa.array(np.flatnonzero(whole))
            packed = pa.array([p.tobytes() for p in np.floor(scale * points[whole])], pa.binary())
            columns = [batch.column(k).take(chosen) for k in (0, 1, 3)]
            yield pa.RecordBatch.from_arrays([*columns, packed], ["id", "label", "anchor", "point"])

    schema = f"id {kinds[vec_id]}, label {kinds[label]}, anchor boolean, point binary"
    rows = frame.select(vec_id, label, vector, F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.mapInArrow(pack, schema).groupBy("id").agg(F.min(F.struct("label", "point", "anchor")).alias("row"))
    rows = stored(rows.select(F.col("id").cast("long"), "row.*"), "rows")
    size, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(-(-size // ROWS), min(2 * spark.sparkContext.defaultParallelism, 1 + size // 1_000))
    blocks = 1 + asked // ANCHORS
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    rows = rows.withColumn("part", deal(parts)).withColumn("block", F.explode(F.expr(f"sequence(0, {blocks - 1})")))
    # What the first part of the rows gives spares most of the others from sending much.
    cuts = [0, parts // 16, parts] if parts > 32 else [0, parts]

    def search(queries: DataFrame, count: int, same_label: bool, name: str) -> DataFrame:
        found = None
        for step, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
            sent = queries.withColumn("part", F.explode(F.expr(f"sequence({low}, {high - 1})")))
            here = rows.where(F.col("part").between(low, high - 1)).select("block", "part", "id", "label", "point")
            new = sent.groupBy("block", "part").cogroup(here.groupBy("block", "part")).applyInArrow(
                lambda a, b: searched(a, b, count, same_label), "anchor long, slot long, id long, score long"
            )
            ranked = (new if found is None else found.drop("rank").unionByName(new)).selectExpr(
                "*", "row_number() OVER (PARTITION BY anchor, slot ORDER BY score DESC, id) AS rank"
            )
            found = stored(ranked.where(F.col("rank") <= count), f"{name}-{step}")
            if high < parts:  # a full window needs nothing below its last score
                last = found.where(F.col("rank") == count).groupBy("anchor").agg(
                    F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("last")
                )  # as many entries as there are windows
                queries = queries.join(last, queries["id"] == last["anchor"], "left").drop("anchor")
                queries = queries.withColumn("lows", F.expr("transform(lows, (l, k) -> greatest(l, last[k]))")).drop("last")
        return found

    queries = rows.where("anchor AND block = 0").select("id", "label", "point", deal(blocks).alias("block"))
    queries = stored(queries, "anchors")
    everything = queries.withColumns({"lows": F.array(F.lit(LOWEST)), "tops": F.array(F.lit(HIGHEST))})
    best = search(everything, positives, True, "positives")
    least, most = window
    # Windows in the order of the positives; a missing one and one of a negative score are empty.
    sides = best.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    bounds = lambda side, other: F.expr(
        f"transform(sequence(1, {positives}), k -> CASE WHEN scores[k] >= 0 THEN {side} ELSE {other} END)"
    )
    windows = queries.join(sides, queries["id"] == sides["anchor"]).select(
        "id", "label", "point", "block",
        bounds(f"({least} * scores[k] + 99) div 100", f"{HIGHEST}L").alias("lows"),
        bounds(f"({most} * scores[k]) div 100", f"{LOWEST}L").alias("tops"),
    )
    chosen = search(windows, negatives, False, "negatives")
    pairs = best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive"), F.col("score").alias("close"))
    return chosen.join(pairs, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("close").alias("positive_score"), F.col("score").alias("negative_score"),
    )
