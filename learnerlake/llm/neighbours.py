"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors again and again at the median of a random
projection.  Those near a split go to both sides, so close vectors rarely part.
Only vectors that share a leaf of some tree are compared, exactly.  Two vectors
may meet in many leaves; their link counts in the first of these alone.

Equal vectors are one point with a weight.  A leaf that is too full for one task,
such as that of a large group of near copies, is compared in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.llm import vectors
from learnerlake.llm.components import connected_components
from learnerlake.llm.simhash import Forest as Groups
from learnerlake.session import run_dir

#: Points of one label in a leaf, about, before those near a split are added.
LEAF = 1_000
#: Points that a task compares with each other or with as many others.
TILE = 2_000
#: Points from which the splits are learned, about.
SAMPLE = 50_000
TREES = 4


class Trees:
    """Random splits, learned from a sample; ``margin`` is how far from a split a point goes to both sides."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, margin: float, seed: int = 1):
        self.depth, self.trees, self.margin = depth, trees, margin
        directions = np.random.default_rng(seed).standard_normal((sample.shape[1], trees * depth))
        self.directions = directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-9)
        self.splits = np.zeros((trees, 1 << depth))  # by node, numbered as in a heap
        seen = sample @ self.directions
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                value = seen[:, tree * depth + level]
                order = np.lexsort((value, node))
                first = np.flatnonzero(np.diff(node[order], prepend=0))
                middle = first + np.diff(first, append=len(order)) // 2
                self.splits[tree, node[order[first]]] = value[order[middle]]
                node = 2 * node + (value > self.splits[tree, node])

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every point's leaves in all trees: the point's row and the leaf's number."""
        seen = points @ self.directions
        rows, found = [], []
        for tree in range(self.trees):
            row, node = np.arange(len(points)), np.ones(len(points), np.int64)
            for level in range(self.depth):
                above = seen[row, tree * self.depth + level] - self.splits[tree, node]
                low, high = above <= self.margin, above > -self.margin
                row, node = np.concatenate((row[low], row[high])), np.concatenate((2 * node[low], 2 * node[high] + 1))
            rows.append(row)
            found.append((tree << self.depth) + node - (1 << self.depth))
        row, leaf = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def met_before(leaves: pa.Array, rows: np.ndarray, leaf: int) -> np.ndarray:
    """For the points in ``rows``, a matrix whose products tell which pairs share a leaf before ``leaf``."""
    chosen = leaves.take(pa.array(rows))
    sizes = chosen.value_lengths().to_numpy()
    owner, number = np.repeat(np.arange(len(rows)), sizes), chosen.flatten().to_numpy()
    owner, number = owner[number < leaf], number[number < leaf]
    names, place = np.unique(number, return_inverse=True)
    found = np.zeros((len(rows), len(names)), np.float32)
    found[owner, place] = 1
    return found


def compared(table: pa.Table, least: float, kind: str) -> pa.Table:
    """Every point of a tile with a close one: the weight of its links, and one point of its group."""
    table = table.sort_by("id").combine_chunks()
    ids, copies, side = (table[name].to_numpy() for name in ("id", "copies", "side"))
    leaf, whole = table["leaf"][0].as_py(), table["a"][0].as_py() == table["b"][0].as_py()
    points = np.frombuffer(b"".join(table["point"].to_pylist()), kind).reshape(len(ids), -1).astype(float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    leaves = table["leaves"].combine_chunks()
    here, there = (np.arange(len(ids)),) * 2 if whole else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
    for k in range(0, len(here), 500):
        mine = here[k : k + 500]
        near = points[mine] @ points[there].T >= least
        if whole:
            near[np.arange(len(mine)), mine] = False
        a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(a):
            continue
        near, rows, columns = near[np.ix_(a, b)], mine[a], there[b]
        groups.link(*(x[y] for x, y in zip((rows, columns), np.nonzero(near), strict=True)))
        marks = met_before(leaves, np.concatenate((rows, columns)), leaf)
        near &= marks[: len(rows)] @ marks[len(rows) :].T == 0
        links[rows] += near @ copies[columns]
        if not whole:
            links[columns] += copies[rows] @ near
    root = groups.roots(np.arange(len(ids)))
    found = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[found], "links": links[found], "near": ids[root[found]]})


def near_vectors(
    frame: DataFrame,
    least: float = 0.93,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    trees: int = TREES,
    leaf: int = LEAF,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Vectors of one label link if their cosine is ``least`` or more.  ``n_links``
    counts the others linked with a vector, ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the vector with that id.

    Rows with a null id or label, and vectors that are null, empty, all zero or
    hold a null or non-finite number, link with nothing.  Shorter vectors count as
    if zeros followed.  Repeated rows are vectors like others: they link.
    """
    spark = frame.sparkSession
    folder = run_dir(spark, "near-vectors")
    dims = vectors.width(frame, vector)
    # Numbers keep their type on the way, as doubles would take twice the space.
    element = frame.schema[vector].dataType.elementType.simpleString()
    kind = "<f4" if element == "float" else "<f8"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := f"{folder}/{name}")
        return spark.read.parquet(path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, whole = vectors.matrix(batch.column(2), dims)
            whole &= points.any(1) & batch.column(0).is_valid().to_numpy(False) & batch.column(1).is_valid().to_numpy(False)
            packed = [p.tobytes() if w else None for p, w in zip((points + 0.0).astype(kind), whole, strict=True)]
            names = [p and xxhash.xxh3_128_digest(p) for p in packed]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(names, pa.binary()), pa.array(packed, pa.binary())],
                ["id", "label", "name", "point"],
            )

    types = [frame.schema[c].dataType.simpleString() for c in (vec_id, label)]
    schema = f"id {types[0]}, label {types[1]}, name binary, point binary"
    rows = stored(frame.select(vec_id, label, vector).mapInArrow(pack, schema), "rows")
    points = rows.where("name IS NOT NULL").groupBy("label", "name").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("point").alias("point")
    )
    points = stored(points, "points")
    most = points.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    one_in = max(1, (most[1] or 0) // SAMPLE)
    sample = points.where(F.pmod(F.xxhash64("name"), F.lit(one_in)) == 0).select("point").toArrow()["point"].to_pylist()
    sample = np.frombuffer(b"".join(sample), kind).reshape(-1, max(dims, 1)).astype(float)
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    depth = int(np.log2(max(1, min((most[0] or 0) / leaf, len(sample) / 16))))
    # Half the usual distance of two vectors at the limit, seen along one direction.
    margin = 0.5 * np.sqrt(max(0.0, 2 - 2 * least) / max(dims, 1))
    forest = spark.sparkContext.broadcast(Trees(sample, depth, trees if depth else 1, margin))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.frombuffer(b"".join(batch.column(4).to_pylist()), kind).reshape(batch.num_rows, -1).astype(float)
            row, number = forest.value.leaves(own / np.linalg.norm(own, axis=1)[:, None])
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(number))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in (0, 2, 3, 4)), found], ["label", "id", "copies", "point", "leaves"]
            )

    placed = points.mapInArrow(place, f"label {types[1]}, id {types[0]}, copies long, point binary, leaves array<long>")
    placed = stored(placed, "placed").withColumn("leaf", F.explode("leaves"))
    full = placed.groupBy("label", "leaf").count().where(F.col("count") > TILE)
    full = full.select("label", "leaf", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    dealt = placed.join(full, ["label", "leaf"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "label", "leaf", "id", "copies", "point", "leaves",
        F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
    )
    found = stored(
        dealt.groupBy("label", "leaf", "a", "b").applyInArrow(
            lambda table: compared(table, least, kind), f"id {types[0]}, links long, near {types[0]}"
        ),
        "links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != near"), "id", "near").withColumnRenamed("node", "id")
    named = points.select("label", "name", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "label", "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    own = F.coalesce("component_id", "id")
    return rows.select("id", "label", "name").join(named, ["label", "name"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.cast("long").alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"),
    )
