"""Stored tables, reports and views kept up to date, and erasure from them."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from learnerlake import jobs
from learnerlake.__main__ import merge_transactions, refresh_monthly_revenue
from learnerlake.operators.conform import drop_columns, project
from learnerlake.operators import keys
from learnerlake.operators.snapshots import SnapshotTable
from learnerlake.plans import erasure, history, reports, staging, views
from learnerlake.plans.tables import Tables
from learnerlake.sources.store import Store


def bag(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def test_price_history_extension(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    got = jobs.run_challenge_price_history_extend(spark, t.root)
    second = staging.stage_challenge(t.raw("challenge_second_export"))
    want = history.challenge_price_history(history.price_versions(t.challenges.unionByName(second)))
    assert bag(got.select(*want.columns)) == bag(want)
    before = {(r._id, r.valid_from): r.valid_to for r in history.challenge_price_history(history.price_versions(t.challenges)).collect()}
    for r in got.collect():
        assert r.was_stored == ((r._id, r.valid_from) in before)
        assert r.earlier_valid_to == before.get((r._id, r.valid_from))
    assert {r.was_stored for r in got.collect()} == {True, False}


def test_report_rewrites_only_parts_with_affected_learners(spark, scratch):
    pay = "_id string, learnerobjectid string, purchasetype string, entityobjectid string, amount_paid decimal(18,4), status string"
    other = ["transactiontype", "communityobjectid", "originalcurrency", "currency", "paymentprovider", "paymentmethod", "paymentbrand"]
    empty = lambda frame: frame.withColumns({c: F.lit("x") for c in other}).withColumns(
        {"originalamount": F.col("amount_paid"), "transactioncreatedat": F.lit("2024-01-01").cast("timestamp")}
    )
    rows = [(f"t{k}", None if k % 10 == 9 else f"l{k % 40}", "CHALLENGE", f"c{k % 40}", Decimal(k), "Success") for k in range(200)]
    txn = empty(spark.createDataFrame(rows, pay))
    prices = [f"CAST(1 AS decimal(18,4)) AS {c}" for c in ("amount", "suggestedamount", "minamount")]
    texts = [f"'x' AS {c}" for c in ("title", "currency", "communityobjectid", "pricetype")]
    product = lambda low, high: spark.range(low, high).selectExpr("concat('c', id) AS _id", *texts, *prices)
    folder = product(0, 0)
    table = SnapshotTable(spark, os.path.join(scratch, "report"), "learnerobjectid", parts=16)
    table.replace(reports.report_transaction_details(txn, product(0, 39), folder))
    files = lambda: {f for _, _, names in os.walk(os.path.join(scratch, "report", "data")) for f in names if f.endswith(".parquet")}
    before = files()
    # A payment of learner l3, and the product that only l38 and a learner without an id have bought.
    new = empty(spark.createDataFrame([("n1", "l3", "CHALLENGE", "c1", Decimal(5), "Failed")], pay))
    staged = {"raw_transaction": txn.unionByName(new), "challenge": product(0, 40), "folder": folder}
    arrived = {"raw_transaction": new, "challenge": product(39, 40), "folder": folder}
    got = reports.extend_transaction_report(table, staged, arrived, "b1")
    want = reports.report_transaction_details(staged["raw_transaction"], staged["challenge"], folder)
    assert bag(got) == bag(want)
    after = files()
    assert before <= after and 0 < len(after - before) <= 2 * 3
    reports.extend_transaction_report(table, staged, arrived, "b1")
    assert files() == after


def test_affected_learners_are_picked_without_a_join(spark, scratch, monkeypatch):
    monkeypatch.setattr(keys, "WORDS", 1)  # so that many learners share a bit
    texts = ["transactiontype", "communityobjectid", "originalcurrency", "currency", "paymentprovider", "paymentmethod", "paymentbrand"]
    pay = lambda low, high: spark.range(low, high).selectExpr(
        "concat('t', id) AS _id", "if(id % 9 = 0, NULL, concat('l', id % 90)) AS learnerobjectid", "'CHALLENGE' AS purchasetype",
        "concat('c', id % 30) AS entityobjectid", "'Success' AS status", "TIMESTAMP '2024-01-01' AS transactioncreatedat",
        *[f"'x' AS {c}" for c in texts], *[f"CAST(id AS decimal(18,4)) AS {c}" for c in ("amount_paid", "originalamount")],
    )
    product = lambda low, high: spark.range(low, high).selectExpr(
        "concat('c', id) AS _id", *[f"'x' AS {c}" for c in ("title", "currency", "communityobjectid", "pricetype")],
        *[f"CAST(1 AS decimal(18,4)) AS {c}" for c in ("amount", "suggestedamount", "minamount")],
    )
    plans, details = [], reports.report_transaction_details
    monkeypatch.setattr(reports, "report_transaction_details", lambda paid, *dims: (
        plans.append(paid._jdf.queryExecution().optimizedPlan().toString()), details(paid, *dims))[1])
    table, folder = SnapshotTable(spark, os.path.join(scratch, "report"), "learnerobjectid", parts=4), product(0, 0)
    for batch, (paid, sold) in enumerate([((0, 200), (0, 28)), ((200, 203), (28, 29)), ((203, 203), (3, 4))]):
        arrived = {"raw_transaction": pay(*paid), "challenge": product(*sold), "folder": folder}
        staged = {name: staged[name].unionByName(rows) for name, rows in arrived.items()} if batch else arrived
        got = reports.extend_transaction_report(table, staged, arrived, f"b{batch}")
        assert bag(got) == bag(details(staged["raw_transaction"], staged["challenge"], folder))
    assert len(plans) == 3 and not any("LeftSemi" in plan for plan in plans)


@pytest.mark.parametrize("stop", [0, 2, 3, 6])
def test_stopped_erasure_is_completed(spark, scratch, monkeypatch, stop):
    store = Store(spark, os.path.join(scratch, "store"))
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "learnerobjectid string, v int")
    tables = [("raw", "x"), ("staging", "y")]
    for table in tables:
        store.overwrite_table(rows, *table)
    kept = SnapshotTable(spark, os.path.join(scratch, "kept"), "learnerobjectid", parts=3)
    kept.replace(rows)
    kept.replace(rows)
    asked = spark.createDataFrame([("a",), ("c",), ("c",), (None,), ("z",)], "id string")
    erase = lambda: erasure.erase_learners(store, asked, "r1", tables, {("staging", "kept"): kept})
    write, calls = Store.overwrite_table, []

    def stopping(self, df, layer, name, partition_by=None):
        calls.append(name)
        if len(calls) == stop:
            # Made up for the test: the write dies after it has removed the old rows.
            write(self, df.limit(0), layer, name)
            raise KeyboardInterrupt
        return write(self, df, layer, name, partition_by)

    monkeypatch.setattr(Store, "overwrite_table", stopping)
    if stop:
        with pytest.raises(KeyboardInterrupt):
            erase()
    found = {(r.layer, r.table_name): tuple(r)[2:] for r in erase().collect()}
    assert found == dict.fromkeys([*tables, ("staging", "kept")], (5, 3, 2))
    for frame in (*(store.read_table(*t) for t in tables), kept.current()):
        assert bag(frame) == ["('b', 2)", "(None, 3)"]
    # No file below the store or the other table holds an erased id.
    for folder, _, names in os.walk(scratch):
        if any(n.endswith(".parquet") for n in names) and "__mark" not in folder:
            held = spark.read.parquet(folder)
            if "learnerobjectid" in held.columns:
                assert held.where("learnerobjectid IN ('a', 'c')").isEmpty(), folder


def test_stored_views_equal_the_jobs(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/odd")
    store = Store(spark, scratch)
    store.overwrite_table(t.transactions.limit(5), "staging", "raw_transaction")
    store.overwrite_table(t.participants, "staging", "challenge_participants")
    store.overwrite_table(t.challenges, "staging", "challenge")
    views.publish_dashboard_views(store)
    views.publish_dashboard_views(store)
    store.overwrite_table(t.transactions, "staging", "raw_transaction")
    summary = views.learner_transaction_summary(t.transactions)
    free = views.learner_free_product_actions(t.participants, t.challenges)
    wanted = {
        "learner_transaction_summary": summary,
        "learner_free_product_actions": free,
        "product_type_contribution_monthly": views.product_type_contribution_monthly(t.transactions),
        "product_contribution_summary": views.product_contribution_summary(t.transactions),
        "member_insights": views.member_insights(summary, free),
    }
    later = Store(spark.newSession(), scratch)
    for name, want in wanted.items():
        got = later.read_view(name)
        assert got.columns == want.columns and got.dtypes == want.dtypes, name
        assert bag(got) == bag(want), name


def test_schema_drift(spark, data_dir):
    found = {(r.table_name, r.column_name): (r.state, r.required) for r in jobs.run_schema_drift_check(spark, f"{data_dir}/odd").collect()}
    assert {c for (t, c), v in found.items() if t == "live_events" and v[0] == "extra"} == {"communityobjectid", "createdat", "updatedat"}
    assert {c for (t, c), v in found.items() if t == "live_events" and v[1]} == {"starttime", "endtime"}
    assert {c for (t, c), v in found.items() if t == "challenge" and v[0] == "extra"} == {"description", "status"}
    assert {c for (t, c), v in found.items() if t == "challenge_participants" and v[0] == "extra"} == {"_id", "communityobjectid"}
    assert {c for (t, c), v in found.items() if t == "event_attendees" and v[0] == "present"} == {"amount", "quantity"}
    assert {v[0] for (t, _), v in found.items() if t == "folder_access"} == {"extra"}
    assert {v[0] for (t, _), v in found.items() if t == "raw_transaction"} == {"present"}
    assert found["raw_transaction", "retrycount"] == ("present", True)
    assert found["raw_transaction", "status"] == ("present", False)
    assert found["challenge_participants", "items"] == ("present", True)


def test_folder_access_is_staged_unchanged(spark, data_dir):
    root = f"{data_dir}/odd"
    got, want = staging.run_stage_folder_access(spark, root), Tables(spark, root).raw("folder_access")
    assert got.dtypes == want.dtypes and bag(got) == bag(want)


def test_dropped_and_projected_columns(spark):
    rows = spark.createDataFrame([(1, "a", 2)], "Id int, name string, other int")
    assert drop_columns(rows, ["ID", "absent"]).columns == ["name", "other"]
    got = project(rows, {"label": "name", "next": F.col("Id") + 1})
    assert got.columns == ["label", "next"] and tuple(got.first()) == ("a", 2)


def test_store_jobs_run_twice_alike(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    txn = Tables(spark, root).transactions
    want = bag(history.dedupe_latest_transactions(txn).groupBy("status").count())
    monthly = bag(views.monthly_product_counts(txn))
    for _ in range(2):
        assert bag(merge_transactions(spark, root, scratch)) == want
        assert bag(refresh_monthly_revenue(spark, root, scratch)) == monthly


def test_catalogue_export_changes(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    exports = []
    for frame in (t.challenges, staging.stage_challenge(t.raw("challenge_second_export"))):
        rows = {}
        for r in frame.collect():
            rows.setdefault(r["_id"], []).append(r.asDict())
        current = {}
        for key, found in rows.items():
            time = lambda r: (r["updated_date"] is not None, r["updated_date"])
            last = max(found, key=time)["updated_date"] if any(r["updated_date"] for r in found) else None
            found = [r for r in found if r["updated_date"] == last]
            current[key] = {c: max((r[c] for r in found if r[c] is not None), default=None) for c in found[0]}
        exports.append(current)
    old, new = exports
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        columns = sorted(c for c in a if a[c] != b[c] and c != "updated_date") if a and b else []
        if columns or not (a and b):
            change = "changed" if a and b else "removed" if a else "added"
            want[key] = (change, columns, a and a["amount"], b and b["amount"])
    got = {r["_id"]: tuple(r)[1:] for r in jobs.run_catalogue_export_changes(spark, t.root).collect()}
    assert got == want and {v[0] for v in want.values()} == {"added", "removed", "changed"}
