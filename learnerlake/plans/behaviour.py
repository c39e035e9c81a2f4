"""What learners did: features for models of enrolments, and products that sell together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnerlake.operators.dedupe import ASC, DESC, latest_per_key
from learnerlake.operators.enrich import union_by_name
from learnerlake.plans.challenges import PARTICIPANT_ORDER

SUCCESS = "Success"


def sums_before(events: DataFrame, key: str, measures: Sequence[str], marked: Column) -> DataFrame:
    """For every key and time ``at`` of an event: sums over the key's earlier events, and ``last`` marked one's time.

    Events of one instant don't precede each other.  Sums are built within the hour
    and then over hours, so no task gets all events of a very common key.
    """
    times = events.groupBy(key, "at").agg(
        *[F.sum(m).alias(m) for m in measures], F.max(F.when(marked, F.col("at"))).alias("last")
    ).withColumn("hour", F.date_trunc("hour", "at"))
    hours = times.groupBy(key, "hour").agg(*[F.sum(m).alias(m) for m in measures], F.max("last").alias("last"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_hour = earlier(Window.partitionBy(key, "hour").orderBy("at"))
    by_hour = earlier(Window.partitionBy(key).orderBy("hour"))
    hours = hours.select(
        key, "hour", *[F.sum(m).over(by_hour).alias(f"{m}_hours") for m in measures], F.max("last").over(by_hour).alias("last_hours")
    )
    times = times.withColumns({m: F.sum(m).over(in_hour) for m in measures} | {"last": F.max("last").over(in_hour)})
    total = lambda m: F.coalesce(m, F.lit(0)) + F.coalesce(f"{m}_hours", F.lit(0))
    return times.join(hours, [key, "hour"]).select(
        key, "at", *[total(m).alias(m) for m in measures], F.coalesce("last", "last_hours").alias("last")
    )


def _payment_events(txn: DataFrame) -> DataFrame:
    """(learnerobjectid, at, payments): 1 when a payment becomes successful, -1 when a newer version replaces that."""
    versions = txn.where(F.col("updatedat").isNotNull()).select(
        "_id", F.unix_micros("updatedat").alias("us"), F.when(F.col("status") == SUCCESS, F.col("learnerobjectid")).alias("learnerobjectid")
    ).distinct()
    newer = Window.partitionBy("_id").orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, -1)
    held = versions.withColumn("replaced", F.min("us").over(newer)).where("learnerobjectid IS NOT NULL")
    change = lambda us, n: F.struct(F.timestamp_micros(us).alias("at"), F.lit(n).alias("payments"))
    return held.select("learnerobjectid", F.inline(F.array(change("us", 1), change("replaced", -1)))).where("at IS NOT NULL")


def enrolment_history_features(participants: DataFrame, txn: DataFrame) -> DataFrame:
    """Each enrolment with what was known of its learner and its challenge just before the moment of joining.

    One current version of each enrolment counts.  A payment counts while the version
    known at that moment was successful, whatever became of it later.
    """
    order = [*PARTICIPANT_ORDER, ("joined_date", DESC), ("learnerobjectid", ASC), ("programobjectid", ASC)]
    current = latest_per_key(participants.select("_id", *(name for name, _ in order)), ["_id"], order, versions_col=None)
    current = current.dropna(subset=["joined_date", "learnerobjectid", "programobjectid"]).select(
        "_id", "learnerobjectid", "programobjectid", "joined_date", "completed_date"
    )

    def steps(key: str) -> DataFrame:
        step = lambda at, joins, completions: F.struct(
            F.col(at).alias("at"), F.lit(joins).alias("joins"), F.lit(completions).alias("completions")
        )
        both = F.array(step("joined_date", 1, 0), step("completed_date", 0, 1))
        return current.select(key, F.inline(both)).where("at IS NOT NULL")

    joined = F.col("joins") > 0
    events = union_by_name([steps("learnerobjectid"), _payment_events(txn)], allow_missing=True)
    of_learner = sums_before(events, "learnerobjectid", ["joins", "completions", "payments"], joined)
    of_challenge = sums_before(steps("programobjectid"), "programobjectid", ["joins", "completions"], joined)
    named = lambda rows, who: rows.withColumnsRenamed(
        {"at": "joined_date", "last": f"{who}_last"} | {m: f"{who}_{m}" for m in ("joins", "completions", "payments")}
    )
    # An enrolment completed before it was joined is not one of the others.
    own = F.coalesce(F.col("completed_date") < F.col("joined_date"), F.lit(False)).cast("long")
    since = F.unix_micros("joined_date") - F.unix_micros("learner_last")
    rows = current.join(named(of_learner, "learner"), ["learnerobjectid", "joined_date"])
    return rows.join(named(of_challenge, "challenge"), ["programobjectid", "joined_date"]).select(
        "_id", "learnerobjectid", "programobjectid", "joined_date",
        "learner_joins", (F.col("learner_completions") - own).alias("learner_completions"),
        "challenge_joins", (F.col("challenge_completions") - own).alias("challenge_completions"),
        F.floor(since / 86_400_000_000).cast("long").alias("days_since_join"),
        "learner_payments", F.col("completed_date").isNotNull().alias("completed"),
    )


def products_bought_together(txn: DataFrame, least: int = 5) -> DataFrame:
    """Ordered pairs of products that at least ``least`` learners bought both of, with their lift.

    A pair with that many buyers has one who isn't among the ``least - 1`` learners with
    the most products.  So these few never list their pairs; they are only counted for
    the pairs that others give.
    """
    product, learner = "entityobjectid", "learnerobjectid"
    paid = (F.col("status") == SUCCESS) & F.col("purchasetype").isin("CHALLENGE", "FOLDER", "EVENT")
    bought = txn.where(paid).select(product, learner).dropna().distinct()
    sold = bought.groupBy(product).agg(F.count(F.lit(1)).alias("learners")).where(F.col("learners") >= least)
    bought_often = bought.join(sold, product, "left_semi")
    per_learner = bought_often.groupBy(learner).count().orderBy(F.desc("count"), learner)
    heaviest = F.col(learner).isin([r[learner] for r in per_learner.limit(least - 1).collect()])

    others = bought_often.where(~heaviest)
    second = others.select(learner, F.col(product).alias("second"))
    pairs = others.withColumnRenamed(product, "first").join(second, learner).where("first < second")
    pairs = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared"))
    by_heaviest = bought_often.where(heaviest).groupBy(product).agg(F.collect_set(learner).alias("heaviest"))
    products = sold.join(by_heaviest, product, "left").withColumn(
        "heaviest", F.coalesce("heaviest", F.array().cast("array<string>"))
    )
    side = lambda name: products.select(
        F.col(product).alias(name), F.col("learners").alias(f"{name}_learners"), F.col("heaviest").alias(f"{name}_heaviest")
    )
    pairs = pairs.join(side("first"), "first").join(side("second"), "second").withColumn(
        "shared", F.col("shared") + F.size(F.array_intersect("first_heaviest", "second_heaviest"))
    ).where(F.col("shared") >= least)
    one_way = lambda a, b: F.struct(
        F.col(a).alias(product), F.col(b).alias(f"other_{product}"), F.col(f"{a}_learners").alias("learners"),
        F.col("shared").alias("shared_learners"), (F.col("shared") / F.col(f"{a}_learners") * 100).alias("shared_percent"),
        (F.col("shared") * F.col("buyers") / (F.col("first_learners") * F.col("second_learners"))).alias("lift"),
    )
    buyers = bought.agg(F.count_distinct(learner)).scalar()
    return pairs.withColumn("buyers", buyers).select(F.inline(F.array(one_way("first", "second"), one_way("second", "first"))))
