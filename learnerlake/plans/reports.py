"""Report tables: enrolments with challenge details, payments with products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.functions.metrics import classify, flag_equals
from learnerlake.functions.parse import date_label, days_between, parse_amount
from learnerlake.operators.conform import project
from learnerlake.operators.enrich import attach_group_totals, lookup, typed_lookup, union_by_name
from learnerlake.operators.keys import key_bits, split_by_bits, split_by_keys
from learnerlake.operators.snapshots import SnapshotTable

REPORT_PARTICIPANT_COLUMNS = [
    "learnerobjectid", "challenge_id", "challenge_title", "currency", "minamount",
    "suggestedamount", "amount", "joined_date", "completed_date",
    "participant_status", "completionpoint", "totalpoints",
    "num_items_completed", "participation_days", "completion_status",
]


def report_challenge_participants(participants: DataFrame, challenges: DataFrame) -> DataFrame:
    """One row per staged enrolment (times its challenge versions).

    ``challenge_id`` is the enrolment's programobjectid, so orphans keep it.
    Completion status: COMPLETED if completed_date is set, else KICKED_OUT
    if kicked_out_date is set, else ONGOING.
    """
    enriched = lookup(
        participants.select(
            "learnerobjectid", "programobjectid", "joined_date", "completed_date",
            "kicked_out_date", "status", "completionpoint", "totalpoints",
            "num_items_completed",
        ),
        challenges,
        fk="programobjectid",
        pk="_id",
        columns={
            "challenge_title": "title",
            "currency": "currency",
            "minamount": "minamount",
            "suggestedamount": "suggestedamount",
            "amount": "amount",
        },
    )
    status = classify(
        [
            (F.col("completed_date").isNotNull(), "COMPLETED"),
            (F.col("kicked_out_date").isNotNull(), "KICKED_OUT"),
        ],
        default="ONGOING",
    )
    return enriched.select(
        "learnerobjectid",
        F.col("programobjectid").alias("challenge_id"),
        "challenge_title", "currency", "minamount", "suggestedamount", "amount",
        "joined_date", "completed_date",
        F.col("status").alias("participant_status"),
        "completionpoint", "totalpoints", "num_items_completed",
        days_between("joined_date", "completed_date").alias("participation_days"),
        status.alias("completion_status"),
    )


def _product_columns(df: DataFrame, money_is_text: bool) -> DataFrame:
    money = (lambda c: parse_amount(F.col(c))) if money_is_text else F.col
    return project(df, {
        "_id": "_id",
        "entity_title": "title",
        "entity_currency": "currency",
        "entity_community": "communityobjectid",
        "entity_minamount": money("minamount"),
        "entity_suggestedamount": money("suggestedamount"),
        "entity_amount": money("amount"),
        "entity_pricetype": "pricetype",
    })


def _product_totals(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What each payment adds to its learner's totals: its own figures, times the rows that its product has.

    These are the totals over payments joined with their products, found
    without that join: only payments for products with several rows are joined,
    with the number of these rows.
    """
    product = ["purchasetype", "entityobjectid"]
    success = F.col("status") == "Success"
    paid_type = facts.select(F.sum("amount_paid").alias("s")).schema["s"].dataType
    paid = facts.where(F.col("purchasetype").isin(list(dims)) & F.col("learnerobjectid").isNotNull()).select(
        "learnerobjectid", *product,
        F.col("amount_paid").cast(paid_type).alias("total_paid"),
        F.col("_id").isNotNull().cast("bigint").alias("transaction_count"),
        F.coalesce(success, F.lit(False)).cast("bigint").alias("successful_tx_count"),
        F.coalesce(~success, F.lit(False)).cast("bigint").alias("failed_tx_count"),
    )
    listed = union_by_name([
        df.select(F.lit(kind).alias(product[0]), F.col("_id").alias(product[1])) for kind, df in dims.items()
    ])
    repeated = listed.groupBy(*product).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    several, single = split_by_keys(paid, repeated, product)
    times = F.coalesce("versions", F.lit(1)).cast("decimal(10,0)")
    measures = [f for f in paid.schema.fields if f.name not in ("learnerobjectid", *product)]
    several = several.join(repeated, product, "left").select(
        "learnerobjectid", *((F.col(f.name) * times).cast(f.dataType).alias(f.name) for f in measures)
    )
    return several.unionByName(single.drop(*product))


def report_transaction_details(
    transactions: DataFrame, challenges: DataFrame, folders: DataFrame
) -> DataFrame:
    """One row per challenge or folder payment with product details.

    Challenge and folder rows are tagged and unioned so each payment joins
    its product in one join on (type, id).  Per-learner totals cover these
    joined rows (fan-out included) and are attached by a pre-aggregated join,
    so NULL learners get NULL totals.
    """
    facts = transactions.select(
        "_id", "transactioncreatedat", "transactiontype", "purchasetype",
        "entityobjectid", "communityobjectid", "learnerobjectid",
        "originalcurrency", "currency", "originalamount", "amount_paid", "status",
        "paymentprovider", "paymentmethod", "paymentbrand",
    )
    dims = {
        "CHALLENGE": _product_columns(challenges, money_is_text=False),
        "FOLDER": _product_columns(folders, money_is_text=True),
    }
    joined = typed_lookup(facts, type_col="purchasetype", fk="entityobjectid", dims=dims)
    totals = _product_totals(facts, dims)
    measures = [c for c in totals.columns if c != "learnerobjectid"]
    paid_type = facts.select(F.sum("amount_paid").alias("s")).schema["s"].dataType
    with_totals = attach_group_totals(
        joined,
        ["learnerobjectid"],
        [F.sum(c).cast(paid_type if c == "total_paid" else "bigint").alias(c) for c in measures],
        source=totals,
    )
    ts = F.col("transactioncreatedat")
    return with_totals.select(
        F.col("_id").alias("transaction_id"),
        ts,
        date_label(ts).alias("transaction_date"),
        F.month(ts).alias("transaction_month"),
        F.year(ts).alias("transaction_year"),
        "transactiontype",
        "purchasetype",
        F.col("purchasetype").alias("entity_type"),
        "entityobjectid",
        "entity_title", "entity_currency", "entity_community",
        "entity_minamount", "entity_suggestedamount", "entity_amount",
        "entity_pricetype",
        F.col("communityobjectid").alias("payer_community"),
        "learnerobjectid",
        "originalcurrency",
        F.col("currency").alias("settlement_currency"),
        "originalamount", "amount_paid", "status",
        flag_equals("status", "Success").alias("is_success"),
        "paymentprovider", "paymentmethod", "paymentbrand",
        "total_paid", "transaction_count", "successful_tx_count", "failed_tx_count",
    )


# Staged table -> purchase type of the products in it.
PRODUCT_TABLES = {"challenge": "CHALLENGE", "folder": "FOLDER"}


def extend_transaction_report(
    report: SnapshotTable, staged: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame], batch_id: str
) -> DataFrame:
    """Fold a batch of payments, challenges and folders into the stored payment report.

    ``staged`` holds the whole staging tables, the batch included, and ``arrived``
    the batch's own rows.  ``report`` is split by ``learnerobjectid``.  A learner is
    affected by own new payments and by new versions of products paid for.  Their rows
    are worked out again, with those of the few others that share a bit with them, and only
    the parts of the table that hold these rows are written, all in one step.  A new
    report is made from all staged payments.  The same batch again changes nothing.
    """
    if report.has_merged(batch_id):
        return report.current()
    payments, dims = staged["raw_transaction"], (staged["challenge"], staged["folder"])
    if report.latest_snapshot() is None:
        return report.replace(report_transaction_details(payments, *dims), batch_id)
    learner, product, kinds = ["learnerobjectid"], ["purchasetype", "entityobjectid"], list(PRODUCT_TABLES.values())
    products = union_by_name([
        arrived[name].select(F.lit(kind).alias(product[0]), F.col("_id").alias(product[1]))
        for name, kind in PRODUCT_TABLES.items()
    ])
    paid = payments.where(F.col("purchasetype").isin(kinds))
    for_products, _ = split_by_keys(paid.select(*learner, *product), products, product)
    own = arrived["raw_transaction"].where(F.col("purchasetype").isin(kinds))
    affected = key_bits(own.select(*learner).unionByName(for_products.select(*learner)), learner)
    # Stored, as it is used for each reading of payments and report; it holds no ids.
    affected.write.mode("overwrite").parquet(f"{report.path}/affected")
    affected = report.spark.read.parquet(f"{report.path}/affected")
    again, _ = split_by_bits(paid, affected, learner)
    parts = [r[0] for r in again.select(report.part_of(F.col(*learner))).distinct().collect()]
    new = report_transaction_details(again, *dims)
    if parts:
        _, others = split_by_bits(report.current(parts), affected, learner)
        new = new.unionByName(others)
    return report.replace(new, batch_id, parts)


def extend_participant_report(
    report: SnapshotTable, staged: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame], batch_id: str
) -> DataFrame:
    """Fold a batch of enrolments and challenges into the stored enrolment report.

    Tables are given as for the payment report.  ``report`` is split by ``challenge_id``;
    the parts with a challenge that has new versions or enrolments are made again from
    the staging tables.  The same batch again changes nothing.
    """
    if report.has_merged(batch_id):
        return report.current()
    if report.latest_snapshot() is None:
        whole = report_challenge_participants(staged["challenge_participants"], staged["challenge"])
        return report.replace(whole, batch_id)
    enrolled = report.part_of(F.col("programobjectid"))
    touched = arrived["challenge_participants"].select(enrolled.alias("part")).unionByName(
        arrived["challenge"].select(report.part_of(F.col("_id")).alias("part"))
    )
    parts = [r["part"] for r in touched.distinct().collect()]
    participants = staged["challenge_participants"].where(enrolled.isin(parts))
    return report.replace(report_challenge_participants(participants, staged["challenge"]), batch_id, parts)


def run_report_challenge_participants(spark, root: str) -> DataFrame:
    """Build and overwrite the report table ``report_challenge_participants``."""
    from learnerlake.plans.tables import Tables
    from learnerlake.session import run_dir
    from learnerlake.sources.store import Store

    t = Tables(spark, root)
    store = Store(spark, run_dir(spark, "report_challenge_participants"))
    report = report_challenge_participants(t.participants, t.challenges)
    return store.overwrite_table(report, "report", "report_challenge_participants")


def run_report_transaction_details(spark, root: str) -> DataFrame:
    """Build and overwrite the report table ``report_transaction_details``."""
    from learnerlake.plans.tables import Tables
    from learnerlake.session import run_dir
    from learnerlake.sources.store import Store

    t = Tables(spark, root)
    store = Store(spark, run_dir(spark, "report_transaction_details"))
    report = report_transaction_details(t.transactions, t.challenges, t.folders)
    return store.overwrite_table(report, "report", "report_transaction_details")
