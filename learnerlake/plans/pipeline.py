"""Full refresh: CSV exports -> raw -> staging -> reports -> views.

Every layer is written to its own tables and read back from them, so no
step overwrites a table it reads, and every table is replaced as a whole.
Rerunning, or restarting after a stop at any point, therefore rewrites the
same tables from the same inputs and ends identical to one clean run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.operators.enrich import union_by_name
from learnerlake.plans import staging, views
from learnerlake.plans.reports import report_challenge_participants, report_transaction_details
from learnerlake.session import apply_defaults
from learnerlake.sources.csv import MANIFEST, ingest_manifest
from learnerlake.sources.store import Store, publish_view

# Raw table (named from its CSV file) -> staging spec.  The staging table
# keeps the raw table's name in the staging layer.
PIPELINE_STAGING = {
    "challenge": staging.CHALLENGE_SPEC,
    "challenge_participants": staging.PARTICIPANTS_SPEC,
    "events": staging.EVENTS_SPEC,
    "event_attendees": staging.ATTENDEES_SPEC,
    "folder": staging.FOLDER_SPEC,
    "folder_access": staging.FOLDER_ACCESS_SPEC,
    "raw_transaction": staging.TRANSACTION_SPEC,
}


def _count(df: DataFrame, layer: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count"
    )


def full_refresh(
    spark: SparkSession,
    csv_base: str,
    store: Store,
    manifest: Mapping[str, Sequence[str]] = MANIFEST,
) -> DataFrame:
    """Run ingest, the seven staging jobs, both reports and the four views.

    Returns one row per produced object: layer, name and row count.
    """
    apply_defaults(spark)
    counts: list[DataFrame] = []
    ingest_manifest(spark, csv_base, store, manifest)
    for name in PIPELINE_STAGING:
        counts.append(_count(store.read_table("raw", name), "raw", name))
    staged: dict[str, DataFrame] = {}
    for name, spec in PIPELINE_STAGING.items():
        staged[name] = store.overwrite_table(spec.apply(store.read_table("raw", name)), "staging", name)
        counts.append(_count(staged[name], "staging", name))
    reports = {
        "report_challenge_participants": report_challenge_participants(
            staged["challenge_participants"], staged["challenge"]
        ),
        "report_transaction_details": report_transaction_details(
            staged["raw_transaction"], staged["challenge"], staged["folder"]
        ),
    }
    for name, df in reports.items():
        counts.append(_count(store.overwrite_table(df, "report", name), "report", name))
    txn = staged["raw_transaction"]
    view_frames = {
        "learner_transaction_summary": views.learner_transaction_summary(txn),
        "learner_free_product_actions": views.learner_free_product_actions(
            staged["challenge_participants"], staged["challenge"]
        ),
        "product_type_contribution_monthly": views.product_type_contribution_monthly(txn),
        "product_contribution_summary": views.product_contribution_summary(txn),
    }
    for name, df in view_frames.items():
        counts.append(_count(publish_view(df, name), "view", name))
    return union_by_name(counts)
