"""Layered table store over any Spark file format.

A store is a root folder, a format and write options.  Tables live at
``<root>/<layer>/<name>``.  Every write fully replaces its table, so reruns
are idempotent; jobs write each layer to different tables than they read, as
Spark refuses to overwrite a path the same plan reads.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def read_table(self, layer: str, name: str) -> DataFrame:
        """Full scan of a layer table; filters and projections push down."""
        return self.spark.read.format(self.fmt).options(**self.options).load(self.path(layer, name))

    def overwrite_table(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Replace a whole table and return a DataFrame reading it back.

        Reading back cuts the lineage: later steps start from the written
        files, not from the plan that produced them.
        """
        writer = df.write.format(self.fmt).options(**self.options).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, name))
        return self.read_table(layer, name)

    def has_table(self, layer: str, name: str) -> bool:
        try:
            self.read_table(layer, name)
        except AnalysisException:
            return False
        return True

    def publish_view(self, name: str, query: str) -> None:
        """Keep a query under a name, for this and later sessions; publishing again replaces it.

        The query is Spark SQL that names staging tables, or other views of the
        store, in braces: ``SELECT count(*) FROM {raw_transaction}``.
        """
        view = self.spark.createDataFrame([(name, query)], "name string, query string").coalesce(1)
        view.write.mode("overwrite").json(self.path("view", name))

    def read_view(self, name: str) -> DataFrame:
        """The rows that a published view has now: it reads the tables as they are."""
        query = self.spark.read.schema("name string, query string").json(self.path("view", name)).first()["query"]
        inputs = {part for _, part, _, _ in Formatter().parse(query) if part}
        return self.spark.sql(query, **{i: self._input(i) for i in inputs})

    def _input(self, name: str) -> DataFrame:
        return self.read_table("staging", name) if self.has_table("staging", name) else self.read_view(name)


@dataclass(frozen=True)
class RawSource:
    """Raw layer laid out as one ``<name>.parquet`` file or folder per table."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a named, unmaterialised view of ``df``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
