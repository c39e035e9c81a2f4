"""What the models promise, on the small raw tables."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnerlake import jobs
from learnerlake.functions import parse
from learnerlake.functions.json import json_item_count
from learnerlake.plans.quality import CURRENCY_COLUMNS, currency_code_audit
from learnerlake.plans.tables import Tables


def test_open_payments_are_scored_too(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = {"SUCCESS": 1, "REFUNDED": 1, "FAILED": 0, "CANCELLED": 0}
    attempts = Tables(spark, root).transactions.select("_id", F.upper(F.trim("status"))).collect()
    scored = jobs.run_payment_success_model(spark, root).collect()
    assert Counter((r.transaction_id, r.label) for r in scored) == Counter((i, labels.get(s)) for i, s in attempts)
    assert any(r.label is None for r in scored)
    assert all(0 <= r.probability <= 1 for r in scored)


def test_forecast_months_on_raw_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    last = Tables(spark, root).transactions.where("status = 'Success'").agg(F.max(F.to_date("transactioncreatedat"))).first()[0]
    next_month = (last + timedelta(days=1)).replace(day=1)
    months = {r.month for r in jobs.run_monthly_revenue_forecast(spark, root).collect()}
    assert min(months) == next_month.strftime("%Y-%m") and len(months) == 3 and isinstance(last, date)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_parsing_rules(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        times = {
            "2024-03-01T10:00Z": datetime(2024, 3, 1, 10),
            " 2024-03-01T10:00+05:30 ": datetime(2024, 3, 1, 4, 30),
            "2024-03-01 10:00": datetime(2024, 3, 1, 10),
            "2024-02-30T10:00Z": None,
        }
        frame = spark.createDataFrame([(x,) for x in times], "x string")
        # As text, so that the machine's time zone plays no part.
        found = {r.x: r.t for r in frame.select("x", parse.parse_timestamp("x").cast("string").alias("t")).collect()}
        assert found == {x: None if t is None else str(t) for x, t in times.items()}
        item = T.StructType([T.StructField("index", T.StringType())])
        counts = {"[null]": -1, '[{"index": 1}]': 1, "[]": 0, '[{"index": 1}] junk': -1, '[{"index": 1}, null]': -1, "[1]": -1}
        frame = spark.createDataFrame([(x,) for x in counts], "x string")
        assert {r.x: r.n for r in frame.select("x", json_item_count("x", item).alias("n")).collect()} == counts
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_currency_audit_reports_a_line_break(spark):
    columns = "currency string, originalcurrency string"
    tables = {}
    for table, _ in CURRENCY_COLUMNS:
        tables[table] = spark.createDataFrame([("USD\n", "USD"), ("EUR", "EUR")], columns)
    assert {r.value for r in currency_code_audit(tables).collect()} == {"USD\n"}
