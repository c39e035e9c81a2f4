"""Erasure of learners from every stored layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.operators.enrich import union_by_name
from learnerlake.operators.keys import without_keys
from learnerlake.operators.snapshots import SnapshotTable
from learnerlake.sources.store import Store

LEARNER = "learnerobjectid"
# Every (layer, table) with rows of single learners.
LEARNER_TABLES = [
    *((layer, name) for layer in ("raw", "staging")
      for name in ("challenge_participants", "event_attendees", "folder_access", "raw_transaction")),
    ("report", "report_challenge_participants"),
    ("report", "report_transaction_details"),
]


def erase_learners(
    store: Store,
    learners: DataFrame,
    request_id: str,
    tables: Sequence[tuple[str, str]] = LEARNER_TABLES,
    snapshots: Mapping[tuple[str, str], SnapshotTable] | None = None,
) -> DataFrame:
    """Erase all rows of ``learners`` (one column of ids) and report the counts per table.

    Ids compare exactly, and rows without a learner stay.  ``tables`` are tables of
    the store and ``snapshots`` tables kept elsewhere, which lose their older copies
    too.  The report tables need no new run: a learner's totals depend on own rows only.

    A table can't be read and written at once, so what is left of it is first written
    beside it.  Each finished step is noted under ``request_id``.  A run stopped at any
    moment is completed by calling this again with the same learners; the counts stay
    those from before the first run.
    """
    spark, snapshots = store.spark, snapshots or {}
    erased = learners.toDF("__erased").where("__erased IS NOT NULL").distinct()
    work = f"erasure/{request_id}"

    def read(table: tuple[str, str]) -> DataFrame:
        return snapshots[table].current() if table in snapshots else store.read_table(*table)

    def left(rows: DataFrame) -> DataFrame:
        return without_keys(rows, erased.withColumnRenamed("__erased", LEARNER), LEARNER)

    every = [*tables, *snapshots]
    if not store.has_table(work, "counts"):
        asked = erased.withColumnRenamed("__erased", LEARNER).withColumn("__asked", F.lit(True))
        counts = union_by_name([
            read(table).groupBy(LEARNER).agg(F.count(F.lit(1)).alias("rows")).join(asked, LEARNER, "left").agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
                F.coalesce(F.sum(F.when(F.col("__asked"), F.col("rows"))), F.lit(0)).alias("rows_erased"),
            ).select(F.lit(table[0]).alias("layer"), F.lit(table[1]).alias("table_name"), "rows_before", "rows_erased")
            for table in every
        ])
        store.overwrite_table(counts.coalesce(1), work, "counts")  # one file: there as a whole or not at all

    def done() -> set[str]:
        """The finished steps, two for each table."""
        return {r["step"] for r in store.read_table(work, "steps").collect()} if store.has_table(work, "steps") else set()

    def note(step: str) -> None:
        row = spark.createDataFrame([(step,)], "step string").coalesce(1)
        row.write.format(store.fmt).options(**store.options).mode("append").save(store.path(work, "steps"))

    for table in tables:
        beside = f"{table[0]}-{table[1]}"
        if f"{beside} written" not in done():
            if f"{beside} copied" not in done():
                store.overwrite_table(left(store.read_table(*table)), work, beside)
                note(f"{beside} copied")
            store.overwrite_table(store.read_table(work, beside), *table)
            note(f"{beside} written")
        rest = spark.createDataFrame([], store.read_table(*table).schema)
        store.overwrite_table(rest, work, beside)
    for (layer, name), table in snapshots.items():
        table.apply_batch(f"{request_id} {layer}-{name}", left)
        table.clear_older_copies()
    return store.read_table(work, "counts").withColumn("rows_left", F.col("rows_before") - F.col("rows_erased"))
