"""Exports that arrive in deliveries: load each once, and take back a faulty one.

Raw and staging tables keep each delivery's rows in a folder of their own and name
it in the column ``delivery``.  So loading touches no earlier rows, and a load that
was stopped writes over what it left.  Deliveries are numbered in the order they arrive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.operators.dedupe import latest_per_key
from learnerlake.operators.enrich import union_by_name
from learnerlake.operators.keys import with_keys, without_keys
from learnerlake.operators.snapshots import SnapshotTable, merge_latest
from learnerlake.plans import reports, views
from learnerlake.plans.history import TRANSACTION_ORDER
from learnerlake.plans.pipeline import PIPELINE_STAGING
from learnerlake.plans.staging import stage_raw_transaction
from learnerlake.sources.store import Store

PARTS = 32


def _folder(name: str, delivery: int) -> str:
    return f"{name}/delivery={delivery}"


def report_tables(store: Store, parts: int = PARTS) -> dict[str, SnapshotTable]:
    """The two report tables that deliveries keep up to date, each split by the key its changes come with."""
    keys = {"report_challenge_participants": "challenge_id", "report_transaction_details": "learnerobjectid"}
    return {name: SnapshotTable(store.spark, store.path("report", name), key, parts) for name, key in keys.items()}


def _counts(store: Store, name: str, delivery: int) -> DataFrame:
    raw = store.read_table("raw", name)
    here, earlier = raw.where(F.col("delivery") == delivery), raw.where(F.col("delivery") < delivery)
    known = F.lit(0).cast("bigint")
    if not earlier.isEmpty():
        known = with_keys(earlier.select("_id"), here.select("_id"), "_id").agg(F.count_distinct("_id")).scalar()
    after = store.read_table("staging", name).where(F.col("delivery") <= delivery).agg(F.count(F.lit(1)))
    found = here.agg(F.count(F.lit(1)).alias("rows_delivered"), F.count_distinct("_id").alias("ids"))
    return found.withColumns({"known_ids": known, "rows_after": after.scalar()}).select(
        F.lit(name).alias("table_name"), "rows_delivered", (F.col("ids") - F.col("known_ids")).alias("new_ids"),
        "known_ids", "rows_after",
    )


def load_delivery(store: Store, delivery: int, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Load one delivery of all exports and bring both reports and the dashboard views up to date.

    ``exports`` has the delivered rows by raw table.  Only these are staged; reports
    write only the parts that they affect.  Returns the load's counts per table.  They are
    written last and mark the delivery as loaded: loading it again returns them and
    changes nothing, and a stopped load is completed by calling this again.
    """
    counts = _folder("deliveries", delivery)
    if store.has_table("loads", counts):
        return store.read_table("loads", counts)
    for name, spec in PIPELINE_STAGING.items():
        raw = store.overwrite_table(exports[name], "raw", _folder(name, delivery))
        store.overwrite_table(spec.apply(raw), "staging", _folder(name, delivery))
    staged = {name: store.read_table("staging", name) for name in PIPELINE_STAGING}
    arrived = {name: rows.where(F.col("delivery") == delivery) for name, rows in staged.items()}
    tables, batch = report_tables(store), f"delivery {delivery}"
    reports.extend_participant_report(tables["report_challenge_participants"], staged, arrived, batch)
    reports.extend_transaction_report(tables["report_transaction_details"], staged, arrived, batch)
    views.publish_dashboard_views(store)
    found = union_by_name([_counts(store, name, delivery) for name in PIPELINE_STAGING])
    return store.overwrite_table(found.coalesce(1), "loads", counts)  # one file: there as a whole or not at all


class PaymentDeliveries:
    """Staged payments by delivery and the current version of each payment; both change in one step.

    A delivery's rows count as staged from the commit that merges them into the table of
    current payments to the commit that takes them out of it.
    """

    def __init__(self, store: Store, parts: int = PARTS):
        self.store = store
        self.table = SnapshotTable(store.spark, store.path("staging", "raw_transaction_current"), "_id", parts)

    def _held(self) -> DataFrame:
        step = F.split("batch", " ")
        steps = self.table.batches().select("number", step[0].alias("step"), step[1].cast("int").alias("delivery"))
        return steps.groupBy("delivery").agg(F.max_by("step", "number").alias("step")).where("step = 'load'").select("delivery")

    def holds(self, delivery: int) -> bool:
        return not self._held().where(F.col("delivery") == delivery).isEmpty()

    def staged(self) -> DataFrame:
        """All staged payments, with the ``delivery`` that each row came in."""
        return self.store.read_table("staging", "raw_transaction").join(self._held(), "delivery", "left_semi")

    def current(self) -> DataFrame:
        """One row per payment: its current version, that one's ``delivery`` and the number of ``versions``."""
        return self.table.current()

    def _parts(self, ids: DataFrame) -> list[int]:
        return [r[0] for r in ids.select(self.table.part_of(F.col("_id"))).distinct().collect()]

    def load(self, delivery: int, raw: DataFrame) -> DataFrame:
        """Stage a delivery of raw payments and merge it; one that is held already changes nothing."""
        if not self.holds(delivery):
            self.store.overwrite_table(stage_raw_transaction(raw), "staging", _folder("raw_transaction", delivery))
            batch = self.store.read_table("staging", "raw_transaction").where(F.col("delivery") == delivery)
            parts = self._parts(batch)
            merged = merge_latest(self.table.current(parts) if parts else None, batch, ["_id"], TRANSACTION_ORDER)
            self.table.replace(merged, f"load {delivery}", parts)
        return self.current()

    def withdraw(self, delivery: int) -> DataFrame:
        """Take a delivery back; returns what became of each of its payments.

        Payments that only it held are ``removed``, those whose current version came from
        it are ``reverted`` to the best of the others, and the rest are ``kept``.  The
        delivery may then be loaded anew.  Withdrawing it again returns the same report.
        """
        folder, report = _folder("raw_transaction", delivery), _folder("withdrawn_payments", delivery)
        if self.holds(delivery):
            staged = self.staged()
            ids = staged.where(F.col("delivery") == delivery).select("_id").distinct()
            parts = self._parts(ids)
            others = with_keys(staged.where(F.col("delivery") != delivery), ids, "_id")
            after = self.store.overwrite_table(latest_per_key(others, ["_id"], TRANSACTION_ORDER), "work", folder)
            held = self.table.current(parts)
            self.store.overwrite_table(self._outcomes(with_keys(held, ids, "_id"), after, delivery), "report", report)
            rest = without_keys(held, ids, "_id").unionByName(after)
            self.table.replace(rest, f"withdraw {delivery}", parts)
        for layer in ("staging", "work"):
            if self.store.has_table(layer, folder):
                schema = self.store.read_table(layer, folder).schema
                self.store.overwrite_table(self.store.spark.createDataFrame([], schema), layer, folder)
        return self.store.read_table("report", report)

    @staticmethod
    def _outcomes(before: DataFrame, after: DataFrame, delivery: int) -> DataFrame:
        def side(rows: DataFrame, name: str) -> DataFrame:
            shown = {"status": "status", "amount_paid": "amount", "versions": "versions", "delivery": "delivery"}
            return rows.select("_id", *(F.col(c).alias(f"{out}_{name}") for c, out in shown.items()))

        outcome = (
            F.when(F.col("delivery_after").isNull(), "removed")
            .when(F.col("delivery_before") == delivery, "reverted")
            .otherwise("kept")
        )
        return side(before, "before").join(side(after, "after"), "_id", "left").select(
            "_id", outcome.alias("outcome"), "status_before", "amount_before", "versions_before",
            "status_after", "amount_after", "versions_after",
        )
