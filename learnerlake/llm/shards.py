"""Sharding by size over sampled splitters.

Records are ordered by a key.  A sample in which large records are likelier
gives quantiles that cut this order into ranges of about equal size; a range
that turns out overfull is divided further.  Running totals within ranges and
over ranges then tell each record its place among all, so shards are equal to
within one record and no task ever sorts more than one range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnerlake.session import run_dir

#: Records of a range, on average.
RANGE_ROWS = 100_000
#: Samples drawn for each range.
DRAWS = 64


def assign_shards(
    records: DataFrame, shards: int, key: str = "key", size: str = "size", record_id: str = "doc_id"
) -> DataFrame:
    """The records with ``shard`` (from 0) and ``slot``, their place there without gaps.

    ``size`` is positive; the shards' total sizes differ by a record at most.
    ``key`` is a long: records with one key lie side by side, in one shard or in
    neighbouring ones.  Keys and ids may be null or repeat.
    """
    spark, folder = records.sparkSession, run_dir(records.sparkSession, "shards")
    # 40 bits of the key and 24 of the id, so that a key with many records can be cut.
    order = F.expr(f"shiftleft(shiftright(coalesce({key}, 0), 24), 24) | (xxhash64({record_id}) & 16777215)")
    records.withColumn("_order", order).write.parquet(f"{folder}/records")
    rows = spark.read.parquet(f"{folder}/records")
    total, count = rows.agg(F.sum(size), F.count("*")).first()
    ranges = max(4 * shards, (count or 0) // RANGE_ROWS)
    chance = F.col(size) * (DRAWS * ranges / (total or 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("draw"), "_order", record_id), F.lit(1 << 30)) < chance * (1 << 30))
    sample = np.sort(drawn.select("_order").toArrow()["_order"].to_numpy())
    splitters = sample[np.arange(1, ranges) * len(sample) // ranges] if len(sample) else sample

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(splitters, batch.column("_order").to_numpy(), "right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found.astype(np.int32))], names=[*batch.schema.names, "_range"]
            )

    dealt = rows.mapInArrow(deal, T.StructType([*rows.schema.fields, T.StructField("_range", T.IntegerType())]))
    held = {r["_range"]: r["count"] for r in dealt.groupBy("_range").count().collect()}
    full = {k: -(-n // RANGE_ROWS) for k, n in held.items() if n > 2 * RANGE_ROWS}
    parts = F.coalesce(F.create_map(*(F.lit(x) for k in full.items() for x in k))[F.col("_range")], F.lit(1)) if full else F.lit(1)
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), record_id), parts))

    inside = Window.partitionBy("_range", "_part").orderBy("_order", record_id).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumns({"_rows": F.count("*").over(inside), "_bytes": F.sum(size).over(inside)})
    # One row for each range.
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_range", "_part").agg(F.count("*").alias("_n"), F.sum(size).alias("_s"))
    sums = sums.select(
        "_range",
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s"),
    )
    middle = F.col("_s") + F.col("_bytes") - F.col(size) / 2
    placed = placed.join(sums, ["_range", "_part"]).select(
        *records.columns,
        F.least(F.lit(shards - 1), F.floor(middle * shards / (total or 1))).cast("int").alias("shard"),
        (F.col("_n") + F.col("_rows") - 1).alias("_place"),
    )
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("_place").alias("first")).collect()}
    firsts = F.array(*(F.lit(first.get(k, 0)).cast("long") for k in range(shards)))
    return placed.select(*records.columns, "shard", (F.col("_place") - firsts[F.col("shard")]).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the documents as ``shard=N`` folders of about equal size, rows in the order of ``slot``.

    A shard of more than one file has its rows in ranges of slots.
    """
    records = docs.select(doc_id, F.xxhash64(text).alias("key"), text_size(text).alias("size"))
    places = assign_shards(records.dropDuplicates([doc_id]), shards, record_id=doc_id).select(doc_id, "shard", "slot")
    placed = docs.join(places, doc_id).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path)


def text_size(text: str):
    """Bytes that a record takes: its text in UTF-8 and eight for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
