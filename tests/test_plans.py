"""Plan shape: no Python UDFs, no shuffle in staging, pruned scans."""

import re

import pytest

from learnerlake import jobs
from learnerlake.plans import reports, staging, views
from learnerlake.plans.tables import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PY_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if n.startswith("run_") and not n.endswith(("_model", "_recommendations", "_segments")) and n != "run_dir"))
def test_no_python_in_plans(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert not any(node in text for node in PY_NODES)


@pytest.mark.parametrize("raw", sorted(staging.STAGING_SPECS))
def test_staging_does_not_shuffle(spark, data_dir, raw):
    t = Tables(spark, f"{data_dir}/sf0.001")
    _, spec = staging.STAGING_SPECS[raw]
    assert "Exchange" not in plan(spec.apply(t.raw(raw)))


def test_view_scan_is_pruned(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    df = views.product_contribution_summary(t.transactions)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<purchasetype:string,amount_paid:string,transactioncreatedat:string>" in text or (
        "retrycount" not in text and "paymentbrand" not in text
    )


def test_payments_are_totalled_without_moving_each_of_them(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(reports.report_transaction_details(t.transactions, t.challenges, t.folders))
    assert re.search(r"hashpartitioning\(learnerobjectid#\d+, \d+\)", text)
    assert not re.search(r"hashpartitioning\(learnerobjectid#\d+, purchasetype", text)


def test_command_line_lists_every_job():
    from learnerlake.__main__ import available_jobs

    names = available_jobs()
    for name in ["stage_raw_transaction", "report_transaction_details", "product_contribution_summary",
                 "learner_purchase_gaps", "stream_stage_transactions", "payment_success_model"]:
        assert name in names
    assert "dir" not in names


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from learnerlake.__main__ import available_jobs

    out = f"{scratch}/out"
    available_jobs()["revenue_rollup"](spark, f"{data_dir}/sf0.001").write.parquet(out)
    assert spark.read.parquet(out).where("level = 'all'").count() == 1
