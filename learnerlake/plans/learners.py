"""Learner activity, retention, conversion and purchase-pattern jobs.

``learnerobjectid`` is the only user key.  One test account appears in
every table, so per-learner work is shaped to survive a learner holding a
large share of all rows: aggregates combine map-side, and windows run only
over pre-aggregated rows or over (learner, hour) buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnerlake.functions.metrics import count_where, safe_percent
from learnerlake.functions.parse import month_label, parse_timestamp

SUCCESS = "Success"
# Product types with their own payment-count column in the product mix.
MIX_TYPES = {
    "CHALLENGE": "challenge_payments",
    "FOLDER": "folder_payments",
    "EVENT": "event_payments",
    "SUBSCRIPTION": "subscription_payments",
}


def monthly_active_learners(
    txn: DataFrame, participants: DataFrame, attendees_raw: DataFrame, access_raw: DataFrame
) -> DataFrame:
    """Distinct active, paying and enrolling learners per UTC month.

    Activity is first reduced to one row per (month, learner) with flags, so
    the three distinct counts become plain sums in a second aggregation.
    """
    acts = (
        txn.select(
            "learnerobjectid",
            F.col("transactioncreatedat").alias("at"),
            (F.col("status") == SUCCESS).alias("paid"),
            F.lit(False).alias("enrolled"),
        )
        .unionByName(
            participants.select(
                "learnerobjectid", F.col("joined_date").alias("at"),
                F.lit(False).alias("paid"), F.lit(True).alias("enrolled"),
            )
        )
        .unionByName(
            attendees_raw.select(
                "learnerobjectid", parse_timestamp("createdat").alias("at"),
                F.lit(False).alias("paid"), F.lit(False).alias("enrolled"),
            )
        )
        .unionByName(
            access_raw.select(
                "learnerobjectid", parse_timestamp("createdat").alias("at"),
                F.lit(False).alias("paid"), F.lit(False).alias("enrolled"),
            )
        )
        .where(F.col("learnerobjectid").isNotNull() & F.col("at").isNotNull())
    )
    per_learner = acts.groupBy(month_label("at").alias("month"), "learnerobjectid").agg(
        F.max(F.coalesce(F.col("paid"), F.lit(False)).cast("int")).alias("paid"),
        F.max(F.col("enrolled").cast("int")).alias("enrolled"),
    )
    return per_learner.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_learners"),
        F.sum("paid").cast("bigint").alias("paying_learners"),
        F.sum("enrolled").cast("bigint").alias("enrolling_learners"),
    )


def learner_cohort_retention(txn: DataFrame) -> DataFrame:
    """Monthly paying-learner retention by cohort of first successful payment.

    Payments are reduced to distinct (learner, month) first; the cohort
    window then sees at most one row per month for any learner.
    """
    rows = txn.where(
        (F.col("status") == SUCCESS)
        & F.col("learnerobjectid").isNotNull()
        & F.col("transactioncreatedat").isNotNull()
    )
    months = rows.select(
        "learnerobjectid", F.trunc(F.to_date("transactioncreatedat"), "month").alias("m")
    ).distinct()
    with_cohort = months.withColumn(
        "cohort_m", F.min("m").over(Window.partitionBy("learnerobjectid"))
    )
    active = with_cohort.groupBy("cohort_m", "m").agg(F.count(F.lit(1)).alias("active_learners"))
    offset = F.months_between("m", "cohort_m").cast("int")
    size = F.max(F.when(F.col("m") == F.col("cohort_m"), F.col("active_learners"))).over(
        Window.partitionBy("cohort_m")
    )
    return active.select(
        F.date_format("cohort_m", "yyyy-MM").alias("cohort"),
        offset.alias("month_offset"),
        "active_learners",
        size.alias("cohort_size"),
    ).withColumn(
        "retention_pct", safe_percent(F.col("active_learners"), F.col("cohort_size"), 2)
    )


def learner_purchase_gaps(txn: DataFrame) -> DataFrame:
    """For each successful payment, the time since the learner's previous one.

    The previous payment is found in two steps so no task holds a whole
    learner: within the same (learner, hour) bucket by a window, otherwise
    as the latest payment of the learner's earlier buckets, taken from a
    per-bucket aggregate.  Payments at the same instant do not precede each
    other.
    """
    rows = txn.where(
        (F.col("status") == SUCCESS)
        & F.col("learnerobjectid").isNotNull()
        & F.col("transactioncreatedat").isNotNull()
    ).select(
        F.col("_id").alias("transaction_id"),
        "learnerobjectid",
        "transactioncreatedat",
        F.unix_micros("transactioncreatedat").alias("us"),
    )
    rows = rows.withColumn("bucket", F.floor(F.col("us") / F.lit(3_600_000_000)))
    in_bucket = Window.partitionBy("learnerobjectid", "bucket").orderBy("us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("prev_in_bucket", F.max("us").over(in_bucket))
    buckets = rows.groupBy("learnerobjectid", "bucket").agg(F.max("us").alias("bucket_max"))
    earlier = Window.partitionBy("learnerobjectid").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = buckets.select(
        "learnerobjectid", "bucket", F.max("bucket_max").over(earlier).alias("prev_bucket_max")
    )
    joined = rows.join(buckets, ["learnerobjectid", "bucket"], "left")
    prev_us = F.coalesce(F.col("prev_in_bucket"), F.col("prev_bucket_max"))
    return joined.select(
        "transaction_id",
        "learnerobjectid",
        "transactioncreatedat",
        F.timestamp_micros(prev_us).alias("previous_at"),
        F.floor((F.col("us") - prev_us) / F.lit(86_400_000_000)).cast("bigint").alias("gap_days"),
    )


def learner_product_mix(
    txn: DataFrame, participants: DataFrame, attendees_raw: DataFrame, access_raw: DataFrame
) -> DataFrame:
    """Per learner: successful payments by type, enrolments, bookings, grants."""
    t = F.col("purchasetype")
    known = F.coalesce(t.isin(list(MIX_TYPES)), F.lit(False))
    # Every payment row names its learner; only successful ones are counted.
    ok = F.coalesce(F.col("status") == SUCCESS, F.lit(False))
    pay = txn.select(
        "learnerobjectid",
        *[F.when(ok & (t == v), 1).otherwise(0).alias(n) for v, n in MIX_TYPES.items()],
        F.when(ok & ~known, 1).otherwise(0).alias("other_payments"),
        F.lit(0).alias("enrolments"), F.lit(0).alias("bookings"), F.lit(0).alias("folder_grants"),
    )
    zeros = {n: F.lit(0) for n in [*MIX_TYPES.values(), "other_payments"]}

    def counted(df: DataFrame, col: str) -> DataFrame:
        cols = {**zeros, "enrolments": F.lit(0), "bookings": F.lit(0), "folder_grants": F.lit(0)}
        cols[col] = F.lit(1)
        return df.select("learnerobjectid", *[v.alias(k) for k, v in cols.items()])

    acts = (
        pay.unionByName(counted(participants, "enrolments"))
        .unionByName(counted(attendees_raw, "bookings"))
        .unionByName(counted(access_raw, "folder_grants"))
        .where(F.col("learnerobjectid").isNotNull())
    )
    names = [*MIX_TYPES.values(), "other_payments", "enrolments", "bookings", "folder_grants"]
    return acts.groupBy("learnerobjectid").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def free_to_paid_conversion(
    participants: DataFrame, challenges: DataFrame, txn: DataFrame
) -> DataFrame:
    """Per month of first free join: learners who later paid successfully.

    A learner converted when their latest paid successful payment is after
    their first free join, so both sides reduce to one row per learner
    before they are joined.
    """
    free_ids = challenges.where(F.col("minamount") == 0).select("_id")
    free = participants.where(
        F.col("learnerobjectid").isNotNull() & F.col("joined_date").isNotNull()
    ).join(free_ids, participants["programobjectid"] == free_ids["_id"], "left_semi")
    first = free.groupBy("learnerobjectid").agg(F.min("joined_date").alias("first_free_join"))
    paid = (
        txn.where(
            (F.col("status") == SUCCESS)
            & (F.col("amount_paid") > 0)
            & F.col("learnerobjectid").isNotNull()
        )
        .groupBy("learnerobjectid")
        .agg(F.max("transactioncreatedat").alias("last_paid"))
    )
    joined = first.join(paid, "learnerobjectid", "left")
    converted = F.coalesce(F.col("last_paid") > F.col("first_free_join"), F.lit(False))
    return (
        joined.groupBy(month_label("first_free_join").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("learners"), count_where(converted).alias("converted_learners"))
        .withColumn(
            "conversion_pct", safe_percent(F.col("converted_learners"), F.col("learners"), 2)
        )
    )


def duplicate_payment_detection(txn: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Pairs of paid successful payments by one learner for one product made
    within ``window_seconds`` of each other.

    A band join: payments are bucketed by ``window_seconds`` and each is
    compared only with payments of the same (learner, product) in its own
    and the two neighbouring buckets, so candidate pairs never span the
    whole group.
    """
    rows = (
        txn.where(
            (F.col("status") == SUCCESS)
            & (F.col("amount_paid") > 0)
            & F.col("learnerobjectid").isNotNull()
            & F.col("entityobjectid").isNotNull()
            & F.col("transactioncreatedat").isNotNull()
        )
        .select(
            "learnerobjectid", "entityobjectid", "_id",
            F.unix_micros("transactioncreatedat").alias("us"),
        )
        .distinct()
    )
    width = window_seconds * 1_000_000
    rows = rows.withColumn("b", F.floor(F.col("us") / F.lit(width)))
    a = rows.select(
        "learnerobjectid", "entityobjectid", "b",
        F.col("_id").alias("id_a"), F.col("us").alias("us_a"),
    )
    b = rows.select(
        "learnerobjectid", "entityobjectid",
        F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("b"),
        F.col("_id").alias("id_b"), F.col("us").alias("us_b"),
    )
    pairs = a.join(b, ["learnerobjectid", "entityobjectid", "b"], "inner").where(
        (F.col("id_a") < F.col("id_b")) & (F.abs(F.col("us_a") - F.col("us_b")) <= F.lit(width))
    )
    return pairs.groupBy(
        "learnerobjectid", "entityobjectid",
        F.col("id_a").alias("first_id"), F.col("id_b").alias("second_id"),
    ).agg(
        F.floor(F.min(F.abs(F.col("us_a") - F.col("us_b"))) / F.lit(1_000_000))
        .cast("bigint")
        .alias("seconds_apart")
    )


def failed_payment_recovery(txn: DataFrame) -> DataFrame:
    """Runs of failed payments by a learner for a product, and the success that ended each.

    A payment counts with the status of its latest version.  The next success is first
    looked for on the same day and then on later ones, so no task gets all payments of a
    learner who pays very often.
    """
    rows = txn.select("_id", "learnerobjectid", "entityobjectid", "transactioncreatedat", "status", "updatedat").distinct()
    newest = rows.groupBy("_id").agg(F.max("updatedat").alias("newest"))
    rows = rows.join(newest, "_id").where(F.col("updatedat").eqNullSafe(F.col("newest")))
    pair = ["learnerobjectid", "entityobjectid"]
    rows = rows.where(F.col("status").isin("Failed", SUCCESS)).dropna(subset=[*pair, "transactioncreatedat"]).select(
        "_id", *pair, F.col("transactioncreatedat").alias("at"), F.to_date("transactioncreatedat").alias("day"),
        F.when(F.col("status") == SUCCESS, F.col("transactioncreatedat")).alias("success"),
    )
    later_days = Window.partitionBy(*pair).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy(*pair, "day").agg(F.min("success").alias("first"))
    days = days.select(*pair, "day", F.min("first").over(later_days).alias("next_day"))
    same_day = Window.partitionBy(*pair, "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    failed = rows.withColumn("next", F.min("success").over(same_day)).where("success IS NULL")
    failed = failed.join(days, [*pair, "day"]).withColumn("recovered_at", F.coalesce("next", "next_day"))
    runs = failed.groupBy(*pair, "recovered_at").agg(
        F.min("at").alias("first_failed_at"), F.max("at").alias("last_failed_at"), F.count_distinct("_id").alias("failures")
    )
    micros = F.unix_micros("recovered_at") - F.unix_micros("first_failed_at")
    return runs.select(
        *pair, "first_failed_at", "last_failed_at", "failures", "recovered_at",
        F.floor(micros / 1_000_000).cast("bigint").alias("recovery_seconds"),
    )


def subscriber_movement_monthly(txn: DataFrame) -> DataFrame:
    """New, retained, returned and lost subscribers of each community per month.

    A learner's active months are compared with the months beside them.  A month that
    only lost subscribers has a row too; the last month with payments loses none.
    """
    rows = txn.where((F.col("purchasetype") == "SUBSCRIPTION") & (F.col("status") == SUCCESS)).dropna(
        subset=["learnerobjectid", "entityobjectid", "transactioncreatedat"]
    )
    at = F.col("transactioncreatedat")
    active = rows.select("entityobjectid", "learnerobjectid", (F.year(at) * 12 + F.month(at) - 1).alias("m")).distinct()
    months = Window.partitionBy("entityobjectid", "learnerobjectid").orderBy("m")
    active = active.withColumns({"before": F.lag("m").over(months), "after": F.lead("m").over(months)})
    here = F.struct(
        F.col("m"), F.lit(1).alias("active"),
        F.col("before").isNull().cast("int").alias("new"),
        F.coalesce(F.col("before") == F.col("m") - 1, F.lit(False)).cast("int").alias("retained"),
        F.coalesce(F.col("before") < F.col("m") - 1, F.lit(False)).cast("int").alias("returned"),
        F.lit(0).alias("lost"),
    )
    zero = F.lit(0)
    gone = F.struct(
        (F.col("m") + 1).alias("m"), zero.alias("active"), zero.alias("new"), zero.alias("retained"),
        zero.alias("returned"), F.lit(1).alias("lost"),
    )
    leaves = F.col("after").isNull() | (F.col("after") > F.col("m") + 1)
    moves = active.select("entityobjectid", F.inline(F.when(leaves, F.array(here, gone)).otherwise(F.array(here))))
    counts = moves.groupBy("entityobjectid", "m").agg(
        F.sum("active").alias("active"), F.sum("new").alias("new_subscribers"), F.sum("retained").alias("retained"),
        F.sum("returned").alias("returned"), F.sum("lost").alias("lost"),
    )
    last = active.agg(F.max("m").alias("last"))
    label = F.date_format(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.join(last, counts["m"] <= last["last"]).select(
        "entityobjectid", label.alias("month"), "active", "new_subscribers", "retained", "returned", "lost"
    )
