"""Streaming jobs run over a raw-layer folder until its files are consumed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from learnerlake.session import apply_defaults, run_dir
from learnerlake.streaming import jobs


def _landing(root: str, name: str) -> str:
    # A glob rather than a plain path: file stream sources read folders or
    # globs, and the raw layer keeps one file per table.
    return f"{root.rstrip('/')}/{name}[.]parquet"


def _setup(spark: SparkSession, job: str) -> tuple[str, str]:
    apply_defaults(spark)
    base = run_dir(spark, job)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def run_stream_stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_stage_transactions")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.stage_transactions_stream(spark, src, table, cp)


def run_stream_dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_dedupe_transactions")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.dedupe_transactions_stream(spark, src, table, cp)


def run_stream_monthly_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_monthly_product_revenue")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.monthly_product_revenue_stream(spark, src, table, cp)


def run_stream_learner_running_totals(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_learner_running_totals")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.learner_running_totals_stream(spark, src, table, cp)


def run_stream_hourly_revenue_watermark(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_hourly_revenue_watermark")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.hourly_revenue_watermark_stream(spark, src, table, cp)


def run_stream_enrolment_upsert(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_enrolment_upsert")
    src = jobs.read_landing(spark, _landing(root, "challenge_participants"), jobs.PARTICIPANT_COLUMNS)
    out = jobs.enrolment_upsert_stream(spark, src, table, cp)
    return out.select("_id", "versions", "updated_date", "completed_date", "kicked_out_date", "status")


def run_stream_late_payment_drops(spark: SparkSession, root: str) -> DataFrame:
    table, cp = _setup(spark, "stream_late_payment_drops")
    src = jobs.read_landing(spark, _landing(root, "raw_transaction"), jobs.TRANSACTION_COLUMNS)
    return jobs.accepted_and_dropped(jobs.late_payment_counts_stream(spark, src, table, cp))
