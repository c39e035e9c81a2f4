"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.session import run_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node; component is its smallest node.

    Each step writes its links to the shared folder, so lineage stays short and
    a lost executor costs no earlier step.  Neighbours are combined by
    aggregates and joins only; no component is ever gathered in one place.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def stored(rows: DataFrame, step: int) -> DataFrame:
        rows.write.parquet(path := f"{folder}/{step}")
        return spark.read.parquet(path)

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()

    # A link points from the larger node to the smaller one.
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    links = stored(links.where("node != parent").distinct(), 0)
    before, step = None, 0
    while (now := state(links)) != before:
        before, step = now, step + 1
        # Large star: larger neighbours move to a node's smallest neighbour.
        both = links.unionAll(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
        large = both.join(least, "node").where("parent > node")
        large = large.select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()
        # Small star: smaller neighbours and the node itself move to the smallest of them.
        least = large.groupBy("node").agg(F.min("parent").alias("least"))
        small = large.join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        small = small.unionAll(least.select("node", F.col("least").alias("parent")))
        links = stored(small.where("node != parent").distinct(), step)
    return links.groupBy("node").agg(F.min("parent").alias("component"))
