"""Accounts over staged payments: changes to closed months, one currency, payouts.

Payments are first reduced to sums per month and group.  Windows run only over
these sums, never over payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnerlake.functions.metrics import count_where
from learnerlake.functions.parse import month_label, parse_timestamp
from learnerlake.operators.dedupe import ASC, DESC, latest_per_key
from learnerlake.operators.enrich import share_of_total, union_by_name
from learnerlake.plans.history import TRANSACTION_ORDER

SUCCESS = "Success"


def closed_month_adjustments(txn: DataFrame) -> DataFrame:
    """How the known revenue of a payment month changed in later months.

    Each version of a payment holds from its ``updatedat`` until the next one's.  So
    it is booked as a plus in the month it came and as a minus in the month it was
    replaced, and what was known at the end of a month is the sum of the bookings so
    far.  Payments without a record time have no place in this and are left out.
    """
    order = [*TRANSACTION_ORDER[1:], ("transactioncreatedat", DESC), ("currency", ASC)]
    columns = ["_id", "updatedat", *(name for name, _ in order)]
    versions = latest_per_key(
        txn.where(F.col("updatedat").isNotNull()).select(*columns), ["_id", "updatedat"], order, versions_col=None
    )
    next_version = F.lead("updatedat").over(Window.partitionBy("_id").orderBy("updatedat"))
    held = versions.withColumn("replacedat", next_version).where(
        (F.col("status") == SUCCESS) & F.col("amount_paid").isNotNull() & F.col("transactioncreatedat").isNotNull()
    )
    bookings = held.select(
        month_label("transactioncreatedat").alias("payment_month"), "currency",
        F.explode(F.array(
            F.struct(month_label("updatedat").alias("month"), F.col("amount_paid").alias("amount")),
            F.struct(month_label("replacedat").alias("month"), (-F.col("amount_paid")).alias("amount")),
        )).alias("booking"),
    )
    sums = bookings.where("booking.month IS NOT NULL").groupBy(
        "payment_month", "currency", F.col("booking.month").alias("booked_month")
    ).agg(F.sum("booking.amount").cast("decimal(28,4)").alias("adjustment"))
    so_far = Window.partitionBy("payment_month", "currency").orderBy("booked_month")
    known = F.sum("adjustment").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(28,4)")
    return sums.withColumn("revenue_after", known).where("booked_month > payment_month AND adjustment != 0").select(
        "payment_month", "currency", "booked_month",
        (F.col("revenue_after") - F.col("adjustment")).cast("decimal(28,4)").alias("revenue_before"),
        "revenue_after", "adjustment",
    )


def _code(currency: str) -> Column:
    return F.upper(F.btrim(F.col(currency), F.lit(" \t\n\v\f\r")))


def _month_number(at: str) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def usd_rates(txn: DataFrame) -> DataFrame:
    """(currency, month_number, usd_rate) for every currency and month that successful payments name.

    A month's rate is what payments charged in the currency were settled at in US
    dollars.  A month without any takes the last rate before it, or else the next one
    after it; a currency without a rate has NULL, and the dollar's rate is one.
    """
    paid = txn.where((F.col("status") == SUCCESS) & F.col("transactioncreatedat").isNotNull())
    month = _month_number("transactioncreatedat").alias("month_number")
    settled = (_code("currency") == "USD") & (F.col("amount_paid") > 0) & (F.col("originalamount") > 0)
    rates = paid.where(settled).groupBy(_code("originalcurrency").alias("currency"), month).agg(
        (F.sum("amount_paid").cast("double") / F.sum("originalamount").cast("double")).alias("rate")
    )
    named = paid.where(F.col("amount_paid").isNotNull()).select(_code("currency").alias("currency"), month).distinct()
    months = union_by_name([rates, named.withColumn("rate", F.lit(None).cast("double"))]).where("currency IS NOT NULL")
    months = months.groupBy("currency", "month_number").agg(F.max("rate").alias("rate"))
    by_month = Window.partitionBy("currency").orderBy("month_number")
    before = F.last("rate", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("rate", ignorenulls=True).over(by_month.rowsBetween(0, Window.unboundedFollowing))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.coalesce(before, after))
    return months.select("currency", "month_number", rate.alias("usd_rate"))


def revenue_in_usd_monthly(txn: DataFrame) -> DataFrame:
    """Successful revenue per month and product type in US dollars, and its share of all revenue.

    Payments are summed per currency before they are converted.  ``unconverted`` counts
    those in a currency without a rate, which add nothing to the revenue.
    """
    rows = txn.where(
        (F.col("status") == SUCCESS) & F.col("transactioncreatedat").isNotNull() & F.col("amount_paid").isNotNull()
    )
    sums = rows.groupBy(
        _month_number("transactioncreatedat").alias("month_number"),
        F.col("purchasetype").alias("product_type"),
        _code("currency").alias("currency"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("amount"))
    priced = sums.join(usd_rates(txn), ["currency", "month_number"], "left")
    monthly = priced.groupBy("month_number", "product_type").agg(
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum(F.when(F.col("usd_rate").isNull(), F.col("payments"))), F.lit(0)).alias("unconverted"),
        F.sum(F.col("amount").cast("double") * F.col("usd_rate")).alias("revenue_usd"),
    )
    return share_of_total(monthly, "revenue_usd", "revenue_percent").select(
        F.floor(F.col("month_number") / 12).cast("int").alias("year"),
        (F.col("month_number") % 12 + 1).cast("int").alias("month"),
        "product_type", "payments", "unconverted", "revenue_usd", "revenue_percent",
    )


def community_payout_statements(txn: DataFrame) -> DataFrame:
    """Each community's monthly payout per currency, debts from refunds carried on.

    One current version of each payment counts.  With ``s`` the sum of all net revenue
    so far and ``m`` its highest value yet (zero at least), all payouts so far are ``m``
    and the debt is ``s - m``.
    """
    order = [
        *TRANSACTION_ORDER, ("transactioncreatedat", DESC),
        ("communityobjectid", ASC), ("currency", ASC), ("ischargeback", ASC),
    ]
    rows = latest_per_key(txn.select("_id", *(name for name, _ in order)), ["_id"], order, versions_col=None)
    rows = rows.where(
        "communityobjectid IS NOT NULL AND currency IS NOT NULL AND transactioncreatedat IS NOT NULL AND amount_paid IS NOT NULL"
    )
    received = (F.col("status") == SUCCESS) & ~F.coalesce("ischargeback", F.lit(False))
    refunded = (F.col("status") == "Refunded") & (F.col("amount_paid") < 0)
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,4)")
    monthly = rows.groupBy("communityobjectid", "currency", month_label("transactioncreatedat").alias("month")).agg(
        money(F.sum(F.when(received, F.col("amount_paid")))).alias("received"),
        money(F.sum(F.when(refunded, -F.col("amount_paid")))).alias("refunded"),
    ).where("received != 0 OR refunded != 0")
    by_month = Window.partitionBy("communityobjectid", "currency").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("total", money(F.sum(F.col("received") - F.col("refunded")).over(so_far)))
    monthly = monthly.withColumn("paid_out", F.greatest(F.max("total").over(so_far), money(F.lit(0))))
    monthly = monthly.withColumn("closing_balance", (F.col("total") - F.col("paid_out")).cast("decimal(28,4)"))
    return monthly.select(
        "communityobjectid", "currency", "month",
        money(F.lag("closing_balance").over(by_month)).alias("opening_balance"),
        "received", "refunded",
        (F.col("paid_out") - money(F.lag("paid_out").over(by_month))).cast("decimal(28,4)").alias("payout"),
        "closing_balance",
    )


def revenue_by_first_product(
    txn: DataFrame, participants_raw: DataFrame, attendees_raw: DataFrame, access_raw: DataFrame
) -> DataFrame:
    """Learners by the product of their first contact, and what they have paid since, in US dollars."""
    def contacts(rows: DataFrame, kind: Column, product: str, at: Column) -> DataFrame:
        return rows.select("learnerobjectid", at.alias("at"), kind.alias("product_type"), F.col(product).alias("product_id"))

    paid = txn.where(F.col("status") == SUCCESS)
    every = union_by_name([
        contacts(participants_raw, F.lit("CHALLENGE"), "programobjectid", parse_timestamp(F.col("joineddate"))),
        contacts(attendees_raw, F.lit("EVENT"), "eventobjectid", parse_timestamp(F.col("createdat"))),
        contacts(access_raw, F.lit("FOLDER"), "folderobjectid", parse_timestamp(F.col("createdat"))),
        contacts(paid, F.col("purchasetype"), "entityobjectid", F.col("transactioncreatedat")),
    ]).dropna()
    first = every.groupBy("learnerobjectid").agg(F.min(F.struct("at", "product_type", "product_id")).alias("first"))
    spent = paid.where(F.col("learnerobjectid").isNotNull() & F.col("amount_paid").isNotNull()).groupBy(
        "learnerobjectid", _code("currency").alias("currency"), _month_number("transactioncreatedat").alias("month_number")
    ).agg(F.sum("amount_paid").alias("amount"), F.max(F.col("amount_paid") > 0).alias("pays"))
    spent = spent.join(usd_rates(txn), ["currency", "month_number"], "left").groupBy("learnerobjectid").agg(
        F.max("pays").alias("pays"), F.sum(F.col("amount").cast("double") * F.col("usd_rate")).alias("usd")
    )
    return first.join(spent, "learnerobjectid", "left").groupBy("first.product_type", "first.product_id").agg(
        F.count(F.lit(1)).alias("learners"),
        count_where(F.col("pays")).alias("paying_learners"),
        F.sum("usd").alias("revenue_usd"),
    )
