"""CSV ingest, table store round trips, snapshot tables and streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from learnerlake.operators.conform import MissingColumnError
from learnerlake.operators.snapshots import SnapshotTable, merge_latest
from learnerlake.plans import staging
from learnerlake.plans.history import TRANSACTION_ORDER, dedupe_latest_transactions
from learnerlake.plans.tables import Tables
from learnerlake.sources.csv import ingest_manifest, read_raw_csv, table_name_for
from learnerlake.sources.store import Store
from learnerlake.streaming import jobs as sjobs


def test_read_raw_csv_edge_cases(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "wb") as f:
        f.write("﻿Id,Txt,N\r\n".encode("utf-8"))
        f.write(b'1,"a,""b""\r\nc",5\r\n2,"",\r\n3,short\r\n4,x,6,extra\r\n')
    rows = sorted(tuple(r) for r in read_raw_csv(spark, path).collect())
    assert rows == [("1", 'a,"b"\nc', "5"), ("2", None, None), ("3", "short", None), ("4", "x", "6")]


def test_table_names():
    assert table_name_for("Challenge Participants.csv") == "challenge_participants"
    assert table_name_for("Raw Transaction.csv") == "raw_transaction"


def test_ingest_manifest_rerun_replaces(spark, scratch):
    base = os.path.join(scratch, "exports")
    os.makedirs(os.path.join(base, "A"))
    with open(os.path.join(base, "A", "Some File.csv"), "w") as f:
        f.write("_id,v\nx, padded \ny,\n")
    store = Store(spark, os.path.join(scratch, "store"))
    for _ in range(2):
        out = ingest_manifest(spark, base, store, {"A": ["Some File.csv"]}).collect()
        assert [(r.table_name, r.row_count) for r in out] == [("some_file", 2)]
    rows = sorted(tuple(r) for r in store.read_table("raw", "some_file").collect())
    assert rows == [("x", " padded "), ("y", None)]


def test_required_columns_fail_and_optional_are_skipped(spark):
    txn = spark.createDataFrame([("t1", "5")], "_id string, amount_paid string")
    with pytest.raises(MissingColumnError):
        staging.stage_raw_transaction(txn)
    events = spark.createDataFrame([("e1", "2024-01-01", "2024-01-02")], "_id string, starttime string, endtime string")
    staged = staging.stage_events(events)
    row = staged.first()
    assert row.paymentmethod_values is None and row.countryprice_countries is None
    assert set(staging.EVENT_COLUMNS) <= set(staged.columns)
    with pytest.raises(MissingColumnError):
        staging.stage_events(events.drop("starttime"))
    folder = spark.createDataFrame([("f1",)], "_id string")
    assert staging.stage_folder(folder).columns == ["_id"]
    att = spark.createDataFrame([("a1", "163.64")], "_id string, amount string")
    assert tuple(staging.stage_event_attendees(att).first()) == ("a1", 163)


def test_staging_keeps_rows(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    for raw, (_, spec) in staging.STAGING_SPECS.items():
        assert spec.apply(t.raw(raw)).count() == t.raw(raw).count()


def test_snapshot_merge_is_idempotent(spark, data_dir, scratch):
    txn = Tables(spark, f"{data_dir}/odd").transactions
    early = F.col("createdat").isNull() | (F.col("createdat") < F.lit("2025-01-01").cast("timestamp"))
    base, batch = txn.where(early), txn.where(~early)
    table = SnapshotTable(spark, os.path.join(scratch, "current"))
    def change(b):
        return lambda cur: merge_latest(cur, b, ["_id"], TRANSACTION_ORDER)

    table.apply_batch("base", change(base))
    table.apply_batch("batch", change(batch))
    first = sorted(tuple(r) for r in table.current().collect())
    table.apply_batch("batch", change(batch))
    assert sorted(tuple(r) for r in table.current().collect()) == first
    want = sorted(tuple(r) for r in dedupe_latest_transactions(txn).select(*table.current().columns).collect())
    assert first == want


def test_stopped_snapshot_is_invisible(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"))
    table.replace(spark.createDataFrame([(1,)], "x int"))
    # A write stopped before its commit leaves a whole or a partial folder behind.
    commits = table.spark.read.parquet(os.path.join(scratch, "t", "commits"))
    assert commits.count() == 1
    left = os.path.join(scratch, "t", "data", "__place=b", "__part=0")
    spark.createDataFrame([(7, None)], "x int, __mark boolean").write.parquet(left)
    os.makedirs(os.path.join(scratch, "t", "commits", "_temporary", "0"))
    assert table.latest_snapshot() == 0
    assert [r.x for r in table.current().collect()] == [1]
    # The next write, and one after it, get through.
    table.apply_batch("b", lambda rows: rows.selectExpr("x + 1 as x"))
    table.apply_batch("b", lambda rows: rows.selectExpr("x + 1 as x"))
    assert [r.x for r in table.current().collect()] == [2]
    assert table.has_merged("b") and not table.has_merged("a")


def test_replacing_parts_leaves_the_others_unwritten(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), key="k", parts=5)
    rows = spark.range(100).selectExpr("id AS k", "id % 7 AS v").unionByName(
        spark.createDataFrame([(None, 1), (None, 1)], "k long, v long")
    )
    table.replace(rows)
    files = lambda: {f for d, _, names in os.walk(os.path.join(scratch, "t", "data")) for f in names if f.endswith(".parquet")}
    before = files()
    assert table.current().count() == 102
    parts = {r[0] for r in rows.where("k < 3 OR k IS NULL").select(table.part_of(F.col("k"))).collect()}
    assert 0 < len(parts) < 5
    # No row is left in one of the parts, and rows of other parts are not taken.
    only = min(parts)
    new = rows.where(table.part_of(F.col("k")) != only).withColumn("v", F.lit(-1).cast("long"))
    table.replace(new, "batch", parts)
    assert before <= files()
    want = rows.where(table.part_of(F.col("k")) != only).select(
        "k", F.when(table.part_of(F.col("k")).isin(parts), -1).otherwise(F.col("v"))
    )
    assert sorted(map(repr, map(tuple, table.current().collect()))) == sorted(map(repr, map(tuple, want.collect())))
    assert table.current(parts).where("v >= 0").count() == 0
    table.clear_older_copies()
    assert table.current().count() == want.count()
    held = spark.read.parquet(os.path.join(scratch, "t", "data")).where("__mark IS NULL")
    assert held.count() == want.count()


def _land(spark, df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_stage_restart_exactly_once(spark, data_dir, scratch):
    raw = Tables(spark, f"{data_dir}/odd").raw("raw_transaction")
    files = _land(spark, raw, os.path.join(scratch, "all"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, os.path.basename(f)))
        src = sjobs.read_landing(spark, landing, sjobs.TRANSACTION_COLUMNS, max_files_per_trigger=1)
        out = sjobs.stage_transactions_stream(spark, src, table, cp)
        if i == 1:
            # Run again with nothing new: the checkpoint prevents duplicates.
            out = sjobs.stage_transactions_stream(spark, src, table, cp)
    want = sorted(map(repr, staging.stage_raw_transaction(raw).collect()))
    assert sorted(map(repr, out.collect())) == want


def test_stream_running_totals_restart(spark, data_dir, scratch):
    raw = Tables(spark, f"{data_dir}/odd").raw("raw_transaction")
    files = _land(spark, raw, os.path.join(scratch, "all"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
        src = sjobs.read_landing(spark, landing, sjobs.TRANSACTION_COLUMNS)
        out = sjobs.learner_running_totals_stream(spark, src, table, cp)
    staged = staging.stage_raw_transaction(raw)
    ok = F.col("status") == "Success"
    want = staged.groupBy("learnerobjectid").agg(
        F.count(F.lit(1)), F.count(F.when(ok, 1)), F.sum(F.when(ok, F.col("amount_paid")))
    )
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
