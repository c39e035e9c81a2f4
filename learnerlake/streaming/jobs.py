"""Streaming versions of the staging and aggregation jobs.

Every job reads files landing in a folder under a declared all-text schema
(no inference), stages them exactly like the batch jobs, and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Appends go through the file sink, whose commit log writes each micro-batch
exactly once; current-state tables are snapshot tables updated in
``foreachBatch`` and keyed by the micro-batch id, so a replayed batch after
a restart changes nothing.  ``trigger(availableNow=True)`` processes what
has landed and stops; drop it to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from learnerlake.functions.metrics import amount_predicates, count_where
from learnerlake.operators.snapshots import SnapshotTable, merge_latest, replace_by_key
from learnerlake.plans.challenges import PARTICIPANT_ORDER
from learnerlake.plans.staging import stage_challenge_participants, stage_raw_transaction

# Columns of the raw payment export, in file order; every one is text.
TRANSACTION_COLUMNS = [
    "_id", "transactiontype", "purchasetype", "entityobjectid", "communityobjectid",
    "learnerobjectid", "originalcurrency", "currency", "originalamount", "amount_paid",
    "status", "paymentprovider", "paymentmethod", "paymentbrand", "retrycount",
    "isrenewalpayment", "ischargeback", "transactioncreatedat", "createdat", "updatedat",
]
# Columns of the raw enrolment export, in file order; every one is text.
PARTICIPANT_COLUMNS = [
    "_id", "learnerobjectid", "programobjectid", "communityobjectid", "status",
    "joineddate", "createdat", "updatedat", "completeddate", "declaredwinnerdate",
    "kickedoutdate", "completionpoint", "totalpoints", "items",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_landing(
    spark: SparkSession,
    path: str,
    columns: list[str],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of ``path`` (a folder or glob) under a text schema."""
    reader = spark.readStream.format(fmt).schema(text_schema(columns))
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _finish(writer: DataStreamWriter, available_now: bool = True, path: str | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stage_transactions_stream(
    spark: SparkSession, source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Append each landed payment, staged, to a table exactly once."""
    staged = stage_raw_transaction(source)
    writer = staged.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    _finish(writer, available_now, table)
    return spark.read.parquet(table)


def dedupe_transactions_stream(
    spark: SparkSession, source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Pass each payment id downstream once; later copies are dropped.

    The ids seen so far live in the checkpointed state store (use the
    RocksDB provider for large id sets).
    """
    staged = stage_raw_transaction(source).dropDuplicates(["_id"])
    writer = staged.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    _finish(writer, available_now, table)
    return spark.read.parquet(table)


def _publish_each_batch(table: SnapshotTable, change):
    def publish(batch: DataFrame, epoch: int) -> None:
        table.apply_batch(f"epoch-{epoch}", lambda current: change(current, batch))

    return publish


def monthly_product_revenue_stream(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Running monthly product counts; late payments update their own month.

    No watermark: a month's state is kept so any late payment can still
    update it.  The (few) monthly groups are republished as a whole after
    every micro-batch.
    """
    staged = stage_raw_transaction(source)
    paid, free, _ = amount_predicates("amount_paid")
    agg = staged.groupBy(
        F.year("transactioncreatedat").alias("year"),
        F.month("transactioncreatedat").alias("month"),
        F.col("purchasetype").alias("product_type"),
    ).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(paid).alias("paid_count"),
        count_where(free).alias("free_count"),
        F.sum("amount_paid").alias("total_revenue"),
    )
    table = SnapshotTable(spark, table_path)
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(table, lambda current, batch: batch))
    )
    _finish(writer, available_now)
    return table.current()


def learner_running_totals_stream(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Per-learner payment counts and successful spend, kept current.

    Update mode emits only the learners a micro-batch changed; they replace
    their rows in the published table.
    """
    staged = stage_raw_transaction(source)
    ok = F.col("status") == "Success"
    agg = staged.groupBy("learnerobjectid").agg(
        F.count(F.lit(1)).alias("payments"),
        count_where(ok).alias("successful"),
        F.sum(F.when(ok, F.col("amount_paid"))).alias("spent"),
    )
    table = SnapshotTable(spark, table_path)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            _publish_each_batch(
                table, lambda current, batch: replace_by_key(current, batch, ["learnerobjectid"])
            )
        )
    )
    _finish(writer, available_now)
    return table.current()


def hourly_revenue_watermark_stream(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> DataFrame:
    """Hourly successful revenue per currency, closed after ``lateness``.

    Each hour is emitted once the watermark passes its end; payments that
    arrive later than the allowance are dropped.
    """
    staged = stage_raw_transaction(source).where(
        (F.col("status") == "Success") & F.col("transactioncreatedat").isNotNull()
    )
    agg = (
        staged.withWatermark("transactioncreatedat", lateness)
        .groupBy(F.window("transactioncreatedat", "1 hour"), "currency")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("revenue"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "currency", "payments", "revenue",
        )
    )
    writer = agg.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    _finish(writer, available_now, table)
    return spark.read.parquet(table)


def late_payment_counts_stream(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Successful payments per day of arrival and hour, with the latest time in each; kept current.

    A payment dated after the day it arrived is left out.  ``accepted_and_dropped``
    tells from these tallies what a lateness rule would drop, in whatever order the
    files came and however they fell into micro-batches.
    """
    staged = stage_raw_transaction(source).where(F.col("status") == "Success")
    arrived = staged.select(F.to_date("createdat").alias("day"), F.col("transactioncreatedat").alias("at"))
    tallies = arrived.where(F.to_date("at") <= F.col("day")).groupBy(
        "day", F.date_trunc("hour", "at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("payments"), F.max("at").alias("latest"))
    table = SnapshotTable(spark, table_path)
    writer = (
        tallies.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            _publish_each_batch(table, lambda current, batch: replace_by_key(current, batch, ["day", "hour"]))
        )
    )
    _finish(writer, available_now)
    return table.current()


def accepted_and_dropped(tallies: DataFrame, lateness: str = "2 days") -> DataFrame:
    """(hour, accepted, dropped): payments in time, and those whose hour had closed when they arrived.

    An hour is closed on a day if it ended ``lateness`` or more before the latest payment
    of all earlier days.
    """
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = tallies.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {lateness}")).alias("watermark")
    )
    closed = F.coalesce(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return tallies.join(days, "day").groupBy("hour").agg(
        F.sum(F.when(closed, zero).otherwise(F.col("payments"))).alias("accepted"),
        F.sum(F.when(closed, F.col("payments")).otherwise(zero)).alias("dropped"),
    )


def enrolment_upsert_stream(
    spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Merge streamed enrolments into a current-state table by id.

    Per id the version first under the current-state ordering wins,
    whatever the arrival order, and versions count every arrived row.
    """
    staged = stage_challenge_participants(source)
    table = SnapshotTable(spark, table_path)
    writer = (
        staged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(
            _publish_each_batch(
                table, lambda current, batch: merge_latest(current, batch, ["_id"], PARTICIPANT_ORDER)
            )
        )
    )
    _finish(writer, available_now)
    return table.current()
