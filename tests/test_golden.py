"""Hand-worked rows for the report jobs and the views."""

import datetime as dt
from decimal import Decimal

import pytest

from learnerlake.plans import reports, staging, views

CHALLENGE = "_id string, title string, minamount string, currency string, amount string, suggestedamount string, pricetype string, communityobjectid string, createdat string, updatedat string, starttime string, endtime string, durationindays string, checkpointdurationindays string, stepbystepunlocking string, areallcheckpointsnotempty string, enablecheckpointsubmissionafterdeadline string"
PARTICIPANTS = "_id string, learnerobjectid string, programobjectid string, status string, joineddate string, createdat string, updatedat string, completeddate string, declaredwinnerdate string, kickedoutdate string, completionpoint string, totalpoints string, items string"
TXN = "_id string, transactiontype string, purchasetype string, entityobjectid string, communityobjectid string, learnerobjectid string, originalcurrency string, currency string, originalamount string, amount_paid string, status string, paymentprovider string, paymentmethod string, paymentbrand string, retrycount string, isrenewalpayment string, ischargeback string, transactioncreatedat string, createdat string, updatedat string"
FOLDER = "_id string, title string, currency string, communityobjectid string, minamount string, suggestedamount string, amount string, pricetype string"


def pad(values, schema):
    n = len(schema.split(","))
    return tuple(values) + (None,) * (n - len(values))


@pytest.fixture()
def golden(spark):
    challenge = spark.createDataFrame(
        [pad(r, CHALLENGE) for r in [("c1", "Free Start", "0"), ("c2", "Pro Track", "10"), ("c3", None, "0"), ("c4", "No Price", None)]],
        CHALLENGE,
    )
    folder = spark.createDataFrame([pad(("f1", "Templates"), FOLDER)], FOLDER)
    parts = [
        ("p1", "u1", "c1", None, "2024-01-01 23:59:00", None, None, "2024-01-02 00:01:00", None, None),
        ("p2", "u1", "c1", None, "2024-02-01", None, None, None, None, "2024-02-03"),
        ("p3", "u1", "c2", None, "2024-03-01", None, None, "2024-03-11", None, "2024-03-12"),
        ("p4", "u2", "c3", None, "2024-01-10", None, None, None, None, None),
        ("p5", "u2", "c4", None, "2024-01-20", None, None, "2024-01-18", None, None),
        ("p6", "u3", "c9", None, "2024-01-05", None, None, None, None, None),
    ]
    participants = spark.createDataFrame([pad(r, PARTICIPANTS) for r in parts], PARTICIPANTS)

    def t(i, learner, ptype, entity, amount, status, time):
        return pad((i, None, ptype, entity, None, learner, None, None, None, amount, status, None, None, None, None, None, None, time), TXN)

    txn = spark.createDataFrame(
        [
            t("t1", "u1", "CHALLENGE", "c2", "20", "Success", "2024-01-05"),
            t("t2", "u1", "CHALLENGE", "c1", "0", "Success", "2024-01-06"),
            t("t3", "u1", "FOLDER", "f1", "10", "Failed", "2024-02-01"),
            t("t4", "u1", "EVENT", "e1", "50", "Success", "2024-02-02"),
            t("t5", "u2", "CHALLENGE", "c9", None, None, "2024-01-31T23:30:00-02:00"),
            t("t6", None, "FOLDER", "f1", "25", "Success", "2024-02-10"),
            t("t7", "u1", "CHALLENGE", "c2", "-5", "Refunded", "2024-01-20"),
            t("t8", "u3", "FOLDER", "c1", "abc", "success", "bad"),
        ],
        TXN,
    )
    return (
        staging.stage_challenge(challenge),
        staging.stage_folder(folder),
        staging.stage_challenge_participants(participants),
        staging.stage_raw_transaction(txn),
    )


def test_report_challenge_participants(golden):
    challenge, _, participants, _ = golden
    rows = reports.report_challenge_participants(participants, challenge).collect()
    got = sorted(((r.learnerobjectid, r.challenge_id, r.challenge_title, r.participation_days, r.completion_status) for r in rows), key=str)
    assert got == sorted([
        ("u1", "c1", "Free Start", 1, "COMPLETED"),
        ("u1", "c1", "Free Start", None, "KICKED_OUT"),
        ("u1", "c2", "Pro Track", 10, "COMPLETED"),
        ("u2", "c3", None, None, "ONGOING"),
        ("u2", "c4", "No Price", -2, "COMPLETED"),
        ("u3", "c9", None, None, "ONGOING"),
    ], key=str)
    assert rows[0].__fields__ == reports.REPORT_PARTICIPANT_COLUMNS


def test_report_transaction_details(golden):
    challenge, folder, _, txn = golden
    rows = {r.transaction_id: r for r in reports.report_transaction_details(txn, challenge, folder).collect()}
    assert "t4" not in rows
    def totals(r):
        return (r.total_paid, r.transaction_count, r.successful_tx_count, r.failed_tx_count)

    for i in ["t1", "t2", "t3", "t7"]:
        assert totals(rows[i]) == (Decimal("25.0000"), 4, 2, 2)
    assert totals(rows["t5"]) == (None, 1, 0, 0)
    assert totals(rows["t6"]) == (None, None, None, None)
    assert totals(rows["t8"]) == (None, 1, 0, 1)
    assert rows["t1"].entity_title == "Pro Track" and rows["t8"].entity_title is None
    assert rows["t6"].is_success and not rows["t8"].is_success


def test_learner_views(golden):
    challenge, _, participants, txn = golden
    summary = {(r.learnerobjectid, r.product_type): r for r in views.learner_transaction_summary(txn).collect()}
    r = summary[("u1", "CHALLENGE")]
    assert (r.total_transactions, r.paid_transactions, r.unpaid_transactions, r.total_amount_spent) == (3, 1, 1, Decimal("15.0000"))
    assert r.transaction_statuses == ["Refunded", "Success"]
    assert summary[("u2", "CHALLENGE")].transaction_statuses == []
    assert summary[("u2", "CHALLENGE")].first_transaction == dt.datetime(2024, 2, 1, 1, 30)
    free = {r.learnerobjectid: r for r in views.learner_free_product_actions(participants, challenge).collect()}
    assert set(free) == {"u1", "u2"}
    assert free["u1"].challenge_titles == ["Free Start"] and free["u2"].challenge_titles == []
    assert free["u1"].first_joined_date == dt.datetime(2024, 1, 1, 23, 59)


def test_monthly_views(golden):
    *_, txn = golden
    monthly = views.product_type_contribution_monthly(txn).collect()
    assert [(r.year, r.month, r.product_type) for r in monthly] == [
        (None, None, "FOLDER"), (2024, 1, "CHALLENGE"), (2024, 2, "CHALLENGE"), (2024, 2, "EVENT"), (2024, 2, "FOLDER"),
    ]
    assert (monthly[1].paid_percentage, monthly[1].free_percentage) == (33.33, 33.33)
    summary = {(r.year, r.month, r.product_type): r for r in views.product_contribution_summary(txn).collect()}
    assert summary[(2024, 1, "CHALLENGE")].revenue_percent == pytest.approx(15.0)
    assert summary[(2024, 2, "FOLDER")].revenue_percent == pytest.approx(35.0)
    assert summary[(None, None, "FOLDER")].revenue_percent is None
    assert summary[(None, None, "FOLDER")].free_count == 0
