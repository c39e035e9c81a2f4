"""Deliveries that are loaded one after another, loaded again, stopped and taken back."""

import os

import pytest
from pyspark.sql import functions as F

from learnerlake.functions.parse import parse_timestamp
from learnerlake.plans import history, reports, staging, views
from learnerlake.plans.deliveries import PaymentDeliveries, load_delivery, report_tables
from learnerlake.plans.pipeline import PIPELINE_STAGING
from learnerlake.plans.tables import Tables
from learnerlake.sources.store import Store


def bag(frame, columns=None):
    return sorted(map(repr, map(tuple, frame.select(*(columns or frame.columns)).collect())))


def split(raw):
    """Rows updated before April 2025 or at no known time, and the rest."""
    late = F.coalesce(parse_timestamp(F.col("updatedat")) >= F.lit("2025-04-01").cast("timestamp"), F.lit(False))
    return {1: raw.where(~late), 2: raw.where(late)}


@pytest.fixture
def store(spark, scratch):
    return Store(spark, os.path.join(scratch, "store"))


def files(store):
    return {os.path.join(at, f) for at, _, names in os.walk(store.root) for f in names if f.endswith(".parquet")}


def test_loads_equal_one_refresh_over_all_rows(spark, data_dir, store, monkeypatch):
    t = Tables(spark, f"{data_dir}/odd")
    parts = {staging.STAGING_SPECS[name][0]: split(t.raw(name)) for name in staging.RAW_TABLES}
    exports = {number: {name: part[number] for name, part in parts.items()} for number in (1, 2)}
    load_delivery(store, 1, exports[1])
    with monkeypatch.context() as stopped:
        stopped.setattr(reports, "extend_transaction_report", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_delivery(store, 2, exports[2])
    counts = {r.table_name: r for r in load_delivery(store, 2, exports[2]).collect()}
    before = files(store)
    assert bag(load_delivery(store, 2, exports[2])) == sorted(repr(tuple(r)) for r in counts.values())
    assert files(store) == before

    whole = {name: part[1].unionByName(part[2]) for name, part in parts.items()}
    staged = {name: spec.apply(whole[name]) for name, spec in PIPELINE_STAGING.items()}
    for name, spec in PIPELINE_STAGING.items():
        assert bag(store.read_table("staging", name), staged[name].columns) == bag(staged[name])
        first, second = ({r[0] for r in parts[name][k].select("_id").collect()} for k in (1, 2))
        want = (parts[name][2].count(), len(second - first), len(second & first), whole[name].count())
        assert tuple(counts[name])[1:] == want
    tables = report_tables(store)
    want = reports.report_challenge_participants(staged["challenge_participants"], staged["challenge"])
    assert bag(tables["report_challenge_participants"].current(), want.columns) == bag(want)
    want = reports.report_transaction_details(staged["raw_transaction"], staged["challenge"], staged["folder"])
    assert bag(tables["report_transaction_details"].current(), want.columns) == bag(want)
    want = views.product_contribution_summary(staged["raw_transaction"]).drop("revenue_percent")
    assert bag(store.read_view("product_contribution_summary"), want.columns) == bag(want)


def test_withdrawn_payments(spark, data_dir, store, monkeypatch):
    raw = Tables(spark, f"{data_dir}/odd").raw("raw_transaction")
    early, late = split(raw).values()
    odd = F.pmod(F.xxhash64("_id", "status"), F.lit(2)) == 1
    given = {1: early, 2: late.where(odd), 3: late.where(~odd)}
    payments = PaymentDeliveries(store, parts=4)
    for number, rows in given.items():
        payments.load(number, rows)
    staged = staging.stage_raw_transaction(raw)
    want = history.dedupe_latest_transactions(staged)
    before = {r._id: r for r in payments.current().collect()}
    assert bag(payments.current(), want.columns) == bag(want) and bag(payments.staged(), staged.columns) == bag(staged)

    with monkeypatch.context() as stopped:
        stopped.setattr(type(payments.table), "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            payments.withdraw(2)
    assert bag(payments.current(), want.columns) == bag(want) and bag(payments.staged(), staged.columns) == bag(staged)

    found = payments.withdraw(2).collect()
    rest = staging.stage_raw_transaction(given[1].unionByName(given[3]))
    left = history.dedupe_latest_transactions(rest)
    assert bag(payments.current(), left.columns) == bag(left) and bag(payments.staged(), rest.columns) == bag(rest)
    after = {r._id: r for r in left.collect()}
    assert {r._id for r in found} == {r._id for r in given[2].select("_id").collect()} and len(found) == len({r._id for r in found})
    for r in found:
        old, new = before[r._id], after.get(r._id)
        assert r.outcome == ("removed" if new is None else "reverted" if old.delivery == 2 else "kept")
        assert tuple(r)[2:5] == (old.status, old.amount_paid, old.versions)
        assert tuple(r)[5:] == ((None,) * 3 if new is None else (new.status, new.amount_paid, new.versions))
    assert {r.outcome for r in found} >= {"removed", "reverted"}

    changes = payments.table.latest_snapshot()
    assert bag(payments.withdraw(2)) == sorted(repr(tuple(r)) for r in found)
    assert payments.table.latest_snapshot() == changes
    payments.load(2, given[2])  # the delivery comes again
    assert bag(payments.current(), want.columns) == bag(want) and bag(payments.staged(), staged.columns) == bag(staged)
