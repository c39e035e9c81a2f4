"""Headed CSV exports -> raw tables of all-text columns.

Exports keep quoted line breaks, so they are read with ``multiLine``; that
makes each file one split.  Point a manifest entry at a folder or glob of
many part files to read in parallel.  The raw layer is landed once as
Parquet and every later job reads that instead of the CSV.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.sources.store import Store

# Export folders and the CSV files in each, as delivered by the source system.
MANIFEST: dict[str, list[str]] = {
    "Challenge": ["Challenge.csv", "Challenge Participants.csv"],
    "Event": ["Events.csv", "Event Attendees.csv"],
    "Folder_access": ["Folder.csv", "Folder Access.csv"],
    "Raw_transaction": ["Raw Transaction.csv"],
}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV (file, folder or glob) with every column as text.

    Quoted fields may hold commas, doubled quotes and line breaks.  Short
    records are padded with NULL, extra fields dropped, and empty fields
    (quoted or not) read as NULL.  White space inside values is kept.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def table_name_for(file_name: str) -> str:
    """``Challenge Participants.csv`` -> ``challenge_participants``."""
    stem = file_name[:-4] if file_name.lower().endswith(".csv") else file_name
    return stem.replace(" ", "_").lower()


def ingest_manifest(
    spark: SparkSession,
    base: str,
    store: Store,
    manifest: Mapping[str, Sequence[str]] = MANIFEST,
    layer: str = "raw",
) -> DataFrame:
    """Land every manifest file as its own raw table; one row per file.

    Returns (folder, file_name, table_name, row_count), where row_count is
    read from the landed table.  Each table is fully replaced, so a rerun
    never appends.
    """
    counts: list[DataFrame] = []
    for folder, files in manifest.items():
        for file_name in files:
            name = table_name_for(file_name)
            raw = read_raw_csv(spark, os.path.join(base, folder, file_name))
            landed = store.overwrite_table(raw, layer, name)
            counts.append(
                landed.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(folder).alias("folder"),
                    F.lit(file_name).alias("file_name"),
                    F.lit(name).alias("table_name"),
                    "row_count",
                )
            )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
