"""Runnable jobs: each takes a session and the raw-layer folder.

The raw layer is a folder holding one ``<table>.parquet`` per export.  Jobs
stage what they read lazily, so staging folds into each job's plan, and
jobs that persist tables write them under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.operators.conform import drop_columns
from learnerlake.operators.snapshots import SnapshotTable
from learnerlake.plans import accounts, behaviour, catalog, challenges, history, learners, quality, revenue, staging
from learnerlake.plans.tables import Tables
from learnerlake.session import run_dir
from learnerlake.sources.store import Store


def _raw_all(t: Tables) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in staging.RAW_TABLES}


# Revenue -----------------------------------------------------------------


def run_monthly_revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_by_currency(Tables(spark, root).transactions)


def run_community_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return revenue.community_revenue_monthly(Tables(spark, root).transactions)


def run_daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue_running_total(Tables(spark, root).transactions)


def run_rolling_7day_revenue_per_community(spark: SparkSession, root: str) -> DataFrame:
    return revenue.rolling_7day_revenue_per_community(Tables(spark, root).transactions)


def run_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_rollup(Tables(spark, root).transactions)


def run_monthly_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_pivot(Tables(spark, root).transactions)


def run_refund_and_chargeback_rates(spark: SparkSession, root: str) -> DataFrame:
    return revenue.refund_and_chargeback_rates(Tables(spark, root).transactions)


def run_renewal_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return revenue.renewal_revenue_share(Tables(spark, root).transactions)


def run_payment_success_rates(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_success_rates(Tables(spark, root).transactions)


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.late_arrival_report(Tables(spark, root).transactions)


def run_top_learners_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_learners_by_spend(Tables(spark, root).transactions)


def run_top_products_by_purchases(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_products_by_purchases(Tables(spark, root).transactions)


def run_underpaid_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue.underpaid_transactions(t.transactions, t.challenges, t.folders)


def run_approx_distinct_learners_monthly(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_distinct_learners_monthly(Tables(spark, root).transactions)


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_amount_quantiles(Tables(spark, root).transactions)


def run_approx_heavy_entities(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_heavy_entities(Tables(spark, root).raw("raw_transaction"))


def run_closed_month_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return accounts.closed_month_adjustments(Tables(spark, root).transactions)


def run_revenue_in_usd_monthly(spark: SparkSession, root: str) -> DataFrame:
    return accounts.revenue_in_usd_monthly(Tables(spark, root).transactions)


def run_community_payout_statements(spark: SparkSession, root: str) -> DataFrame:
    return accounts.community_payout_statements(Tables(spark, root).transactions)


def run_revenue_by_first_product(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.revenue_by_first_product(
        t.transactions, t.raw("challenge_participants"), t.raw("event_attendees"), t.raw("folder_access")
    )


# Learners ----------------------------------------------------------------


def run_failed_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    return learners.failed_payment_recovery(Tables(spark, root).transactions)


def run_subscriber_movement_monthly(spark: SparkSession, root: str) -> DataFrame:
    return learners.subscriber_movement_monthly(Tables(spark, root).transactions)


def run_enrolment_history_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return behaviour.enrolment_history_features(t.participants, t.transactions)


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.products_bought_together(Tables(spark, root).transactions)


def run_monthly_active_learners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learners.monthly_active_learners(
        t.transactions, t.participants, t.raw("event_attendees"), t.raw("folder_access")
    )


def run_learner_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return learners.learner_cohort_retention(Tables(spark, root).transactions)


def run_learner_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return learners.learner_purchase_gaps(Tables(spark, root).transactions)


def run_learner_product_mix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learners.learner_product_mix(
        t.transactions, t.raw("challenge_participants"), t.raw("event_attendees"), t.raw("folder_access")
    )


def run_free_to_paid_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learners.free_to_paid_conversion(t.participants, t.challenges, t.transactions)


def run_duplicate_payment_detection(spark: SparkSession, root: str) -> DataFrame:
    return learners.duplicate_payment_detection(Tables(spark, root).transactions)


# Challenges --------------------------------------------------------------


def run_challenge_completion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return challenges.challenge_completion_funnel(Tables(spark, root).participants)


def run_challenge_item_progress(spark: SparkSession, root: str) -> DataFrame:
    return challenges.challenge_item_progress(Tables(spark, root).raw("challenge_participants"))


def run_winner_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return challenges.winner_leaderboard(Tables(spark, root).participants)


def run_participant_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return challenges.participant_date_anomalies(Tables(spark, root).participants)


def run_latest_participant_state(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated enrolment table; return its key columns."""
    t = Tables(spark, root)
    store = Store(spark, run_dir(spark, "latest_participant_state"))
    table = store.overwrite_table(
        challenges.latest_participant_state(t.participants), "staging", "challenge_participants_current"
    )
    return table.select("_id", "versions", "updated_date", "completed_date", "kicked_out_date", "status")


# Catalogue ---------------------------------------------------------------


def run_event_attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.event_attendance_summary(t.attendees, t.raw("live_events"))


def run_event_payment_method_usage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.event_payment_method_usage(Tables(spark, root).events)


def run_country_price_offers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.country_price_offers(t.folders, t.events)


def run_folder_access_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.folder_access_summary(t.raw("folder_access"), t.raw("folder"))


def run_paid_without_access(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.paid_without_access(t.transactions, t.raw("folder_access"))


def run_access_without_payment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.access_without_payment(t.raw("folder_access"), t.transactions)


def run_community_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.community_catalog_summary(
        t.raw("challenge"), t.raw("folder"), t.raw("live_events"),
        t.raw("challenge_participants"), t.transactions,
    )


def run_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.orphan_references(
        t.raw("challenge"), t.raw("challenge_participants"), t.raw("live_events"),
        t.raw("event_attendees"), t.raw("folder"), t.raw("folder_access"), t.raw("raw_transaction"),
    )


# Data quality ------------------------------------------------------------


def run_column_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_parse_failures(_raw_all(Tables(spark, root)))


def run_duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(_raw_all(Tables(spark, root)))


def run_repeated_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_transaction_ids(Tables(spark, root).transactions)


def run_json_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.json_payload_audit(_raw_all(Tables(spark, root)))


def run_schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_drift_check(spark, _raw_all(Tables(spark, root)))


def run_currency_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.currency_code_audit(_raw_all(Tables(spark, root)))


def run_event_time_clamp_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_time_clamp_report(Tables(spark, root).raw("live_events"))


def run_quarantine_bad_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted payments (staged) and the quarantine (raw + reasons).

    Reasons are computed once into a flagged table; the clean and
    quarantine tables are both derived from it.
    """
    t = Tables(spark, root)
    store = Store(spark, run_dir(spark, "quarantine_bad_transactions"))
    flagged = store.overwrite_table(
        quality.transaction_reasons(t.raw("raw_transaction")), "work", "flagged_transactions"
    )
    accepted = F.size("reasons") == 0
    clean = store.overwrite_table(
        staging.stage_raw_transaction(drop_columns(flagged.where(accepted), ["reasons"])), "staging", "raw_transaction_clean"
    )
    quarantine = store.overwrite_table(flagged.where(~accepted), "quarantine", "raw_transaction")
    return clean.select(
        "_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")
    ).unionByName(quarantine.select("_id", F.lit(False).alias("accepted"), "reasons"))


# History -----------------------------------------------------------------


def run_dedupe_latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated payment table; return its key columns."""
    t = Tables(spark, root)
    store = Store(spark, run_dir(spark, "dedupe_latest_transactions"))
    table = store.overwrite_table(
        history.dedupe_latest_transactions(t.transactions), "staging", "raw_transaction_current"
    )
    return table.select(*history.DEDUPED_COLUMNS)


def run_challenge_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the price history as a snapshot table later exports extend."""
    t = Tables(spark, root)
    table = SnapshotTable(spark, os.path.join(run_dir(spark, "challenge_price_history"), "history"))
    return history.extend_price_history(table, t.challenges, t.source.path("challenge"))


def run_challenge_price_history_extend(spark: SparkSession, root: str) -> DataFrame:
    """Build the price history from the first catalogue export and extend it with the second."""
    t = Tables(spark, root)
    table = SnapshotTable(spark, os.path.join(run_dir(spark, "challenge_price_history_extend"), "history"))
    before = history.extend_price_history(table, t.challenges, t.source.path("challenge"))
    second = staging.stage_challenge(t.raw("challenge_second_export"))
    after = history.extend_price_history(table, second, t.source.path("challenge_second_export"))
    return history.price_history_changes(before, after)


def run_catalogue_export_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.catalogue_export_changes(t.challenges, staging.stage_challenge(t.raw("challenge_second_export")))


def run_transaction_price_asof(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    prices = history.challenge_price_history(history.price_versions(t.challenges))
    return history.transaction_price_asof(t.transactions, prices)


def run_partitioned_transaction_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = os.path.join(run_dir(spark, "partitioned_transaction_store"), "raw_transaction_by_month")
    return history.partition_counts(history.write_partitioned_transactions(t.transactions, path))


# Models ------------------------------------------------------------------


def run_payment_success_model(spark: SparkSession, root: str) -> DataFrame:
    from learnerlake.plans import models

    return models.payment_success_model(Tables(spark, root).transactions)


def run_challenge_completion_model(spark: SparkSession, root: str) -> DataFrame:
    from learnerlake.plans import models

    t = Tables(spark, root)
    return models.challenge_completion_model(t.participants, t.challenges)


def run_learner_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    from learnerlake.plans import models

    return models.learner_rfm_segments(Tables(spark, root).transactions)


def run_monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    from learnerlake.plans import models

    return models.monthly_revenue_forecast(Tables(spark, root).transactions)


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from learnerlake.plans import models

    t = Tables(spark, root)
    inter = models.learner_interactions(
        t.transactions, t.raw("challenge_participants"), t.raw("event_attendees"), t.raw("folder_access")
    )
    return models.product_recommendations(inter)
