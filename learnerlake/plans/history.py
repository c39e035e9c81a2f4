"""Versioned payment and price history: deduplication, merges, price
validity ranges and as-of lookups, incremental refreshes and the
partitioned payment store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnerlake.operators.dedupe import ASC, DESC, latest_per_key
from learnerlake.operators.snapshots import SnapshotTable, merge_latest
from learnerlake.plans.views import monthly_product_counts

# Ordering that picks the current version of a payment.
TRANSACTION_ORDER = [
    ("updatedat", DESC),
    ("createdat", DESC),
    ("status", ASC),
    ("amount_paid", DESC),
]
# Ordering that picks one price row among versions exported at one instant.
PRICE_ORDER = [("amount", DESC), ("minamount", DESC), ("currency", ASC)]

DEDUPED_COLUMNS = ["_id", "versions", "updatedat", "createdat", "status", "amount_paid"]
HISTORY_COLUMNS = ["_id", "valid_from", "valid_to", "amount", "minamount", "currency", "is_current"]


def dedupe_latest_transactions(txn: DataFrame) -> DataFrame:
    """One current version per payment id, every staged column kept."""
    return latest_per_key(txn, ["_id"], TRANSACTION_ORDER)


def upsert_transactions(table: SnapshotTable, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of staged payments into the deduplicated table by id.

    A batch row replaces the kept row when it comes first under the current
    version ordering, and is inserted for a new id.  The merge is written as
    one new snapshot, so a stopped merge leaves the table as before, and
    the batch id is recorded so the same batch merges only once.
    """
    return table.apply_batch(
        batch_id, lambda current: merge_latest(current, batch, ["_id"], TRANSACTION_ORDER)
    )


def price_versions(challenges: DataFrame) -> DataFrame:
    """One price row per (challenge, updated_date) of the staged catalogue."""
    rows = challenges.where(F.col("updated_date").isNotNull()).select(
        "_id", F.col("updated_date").alias("valid_from"), "amount", "minamount", "currency"
    )
    return latest_per_key(rows, ["_id", "valid_from"], PRICE_ORDER, versions_col=None)


def challenge_price_history(versions: DataFrame) -> DataFrame:
    """Validity ranges: each version runs until the next version of its id.

    The window only sees one challenge's versions, a handful of rows.
    """
    w = Window.partitionBy("_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    ).select(*HISTORY_COLUMNS)


def extend_price_history(table: SnapshotTable, challenges: DataFrame, batch_id: str) -> DataFrame:
    """Add a new catalogue export to the stored history and recompute ranges."""

    def change(current: DataFrame | None) -> DataFrame:
        new = price_versions(challenges)
        if current is not None:
            old = current.select("_id", "valid_from", "amount", "minamount", "currency")
            new = latest_per_key(old.unionByName(new), ["_id", "valid_from"], PRICE_ORDER, versions_col=None)
        return challenge_price_history(new)

    return table.apply_batch(batch_id, change)


def price_history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The extended history with what the earlier one said of each range."""
    old = before.select("_id", "valid_from", F.col("valid_to").alias("earlier_valid_to"), F.lit(True).alias("was_stored"))
    return after.join(old, ["_id", "valid_from"], "left").select(
        *HISTORY_COLUMNS, F.coalesce("was_stored", F.lit(False)).alias("was_stored"), "earlier_valid_to"
    )


def catalogue_export_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """What the newer of two staged catalogue exports adds, removes or changes, per challenge.

    A challenge is taken as of its last update in each export.  Where an export has
    several rows of that time, each column takes its greatest value among them.
    """
    columns = [c for c in older.columns if c not in ("_id", "updated_date")]

    def as_of_last_update(rows: DataFrame, name: str) -> DataFrame:
        last = rows.groupBy("_id").agg(F.max("updated_date").alias("__last"))
        rows = rows.join(last, "_id").where(F.col("updated_date").eqNullSafe(F.col("__last")))
        return rows.groupBy("_id").agg(*[F.max(c).alias(c) for c in columns]).select("_id", F.struct(*columns).alias(name))

    both = as_of_last_update(older, "old").join(as_of_last_update(newer, "new"), "_id", "full")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(columns)]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    listed = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs)))
    return both.withColumn("change", change).select(
        "_id", "change", F.coalesce(listed, F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.amount").alias("amount_before"), F.col("new.amount").alias("amount_after"),
    ).where("change != 'changed' OR size(changed_columns) > 0")


def transaction_price_asof(txn: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each challenge payment the price version in force when paid.

    An equi-join on the challenge id with the validity range as a join
    condition; each payment meets only its own challenge's few versions,
    and AQE splits the flagship challenge's hot partition.
    """
    pays = txn.where(
        (F.col("purchasetype") == "CHALLENGE")
        & F.col("transactioncreatedat").isNotNull()
        & F.col("entityobjectid").isNotNull()
    ).select("_id", "entityobjectid", "transactioncreatedat", "amount_paid")
    h = history.select(
        F.col("_id").alias("__cid"),
        F.col("valid_from").alias("version_from"),
        F.col("valid_to").alias("__to"),
        F.col("amount").alias("list_amount"),
        F.col("minamount").alias("list_minamount"),
        F.col("currency").alias("list_currency"),
    )
    cond = (
        (pays["entityobjectid"] == h["__cid"])
        & (h["version_from"] <= pays["transactioncreatedat"])
        & (h["__to"].isNull() | (pays["transactioncreatedat"] < h["__to"]))
    )
    return pays.join(h, cond, "left").select(
        F.col("_id").alias("transaction_id"), "entityobjectid", "transactioncreatedat",
        "amount_paid", "version_from", "list_amount", "list_minamount", "list_currency",
    )


def with_payment_month(txn: DataFrame) -> DataFrame:
    return txn.withColumn("year", F.year("transactioncreatedat")).withColumn(
        "month", F.month("transactioncreatedat")
    )


def write_partitioned_transactions(txn: DataFrame, path: str) -> DataFrame:
    """Write staged payments partitioned by payment year and month.

    Rows are rebalanced by month before the write: a quiet month becomes one
    file, and a busy one is split over several tasks.  With dynamic partition
    overwrite only the partitions written are replaced.
    """
    spark = txn.sparkSession
    (
        with_payment_month(txn)
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )
    return spark.read.parquet(path)


def partition_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def _touched_months(batch: DataFrame) -> DataFrame:
    return with_payment_month(batch).select("year", "month").distinct()


def refresh_monthly_counts(
    spark: SparkSession, path: str, history: DataFrame, batch: DataFrame
) -> DataFrame:
    """Recompute only the months a batch touches in the monthly count table.

    ``history`` holds every staged payment including the batch.  If it has the
    columns ``year`` and ``month`` of the partitioned payment store, only the
    partitions of the touched months are read; dynamic partition overwrite then rewrites just those
    (year, month) partitions, and repeating the refresh changes nothing.
    """
    touched = _touched_months(batch)
    rows = history if {"year", "month"} <= set(history.columns) else with_payment_month(history)
    cond = rows["year"].eqNullSafe(touched["year"]) & rows["month"].eqNullSafe(touched["month"])
    affected = rows.join(touched, cond, "left_semi").drop("year", "month")
    counts = monthly_product_counts(affected)
    (
        counts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )
    return read_monthly_counts(spark, path)


def build_monthly_counts(spark: SparkSession, path: str, txn: DataFrame) -> DataFrame:
    """Create the monthly count table from scratch."""
    monthly_product_counts(txn).write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return read_monthly_counts(spark, path)


def read_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "product_type", "total_transactions", "paid_count", "free_count", "total_revenue",
    )
