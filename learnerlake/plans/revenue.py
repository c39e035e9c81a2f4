"""Revenue analytics over staged payments.

Unless a job says otherwise, "successful" means status exactly 'Success'
('success' and 'SUCCESS ' are other statuses), months are UTC calendar
months of ``transactioncreatedat``, and money is never converted between
currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnerlake.functions.metrics import count_where, safe_percent
from learnerlake.functions.parse import month_label, parse_amount
from learnerlake.operators.ranking import top_k_with_ties

SUCCESS = "Success"
# Product types with their own revenue column in the monthly pivot.
PIVOT_TYPES = {
    "CHALLENGE": "challenge_revenue",
    "FOLDER": "folder_revenue",
    "EVENT": "event_revenue",
    "SUBSCRIPTION": "subscription_revenue",
}


def _success(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("status") == SUCCESS)


def _ym(col: str = "transactioncreatedat"):
    return F.year(col).alias("year"), F.month(col).alias("month")


def monthly_revenue_by_currency(txn: DataFrame) -> DataFrame:
    """Successful revenue per month, settlement currency and product type."""
    rows = _success(txn).where(F.col("transactioncreatedat").isNotNull())
    return rows.groupBy(*_ym(), "currency", F.col("purchasetype").alias("product_type")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_paid").alias("revenue"),
        F.count_distinct("learnerobjectid").alias("learners"),
    )


def community_revenue_monthly(txn: DataFrame) -> DataFrame:
    """Per paying community, month and currency: payments, refunds, payers.

    Paying learners are deduplicated per (group, learner) first, so the
    distinct count costs one extra aggregation instead of a row expansion.
    """
    rows = txn.where(F.col("transactioncreatedat").isNotNull()).select(
        "communityobjectid", *_ym(), "currency", "learnerobjectid", "status", "amount_paid"
    )
    ok = F.col("status") == SUCCESS
    refunded = F.col("status") == "Refunded"
    return rows.groupBy("communityobjectid", "year", "month", "currency").agg(
        count_where(ok).alias("payments"),
        F.sum(F.when(ok, F.col("amount_paid"))).alias("revenue"),
        count_where(refunded).alias("refunds"),
        F.sum(F.when(refunded, F.col("amount_paid"))).alias("refunded_amount"),
        F.count_distinct(F.when(ok, F.col("learnerobjectid"))).alias("paying_learners"),
    )


def daily_revenue_running_total(txn: DataFrame) -> DataFrame:
    """Daily successful revenue per currency and its running total.

    The running sum is a window over the per-day aggregate (one row per
    currency and day), never over payment rows.
    """
    rows = _success(txn).where(
        F.col("transactioncreatedat").isNotNull() & F.col("currency").isNotNull()
    )
    daily = rows.groupBy("currency", F.to_date("transactioncreatedat").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_paid").alias("revenue"),
    )
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(38,4)"))


def rolling_7day_revenue_per_community(txn: DataFrame) -> DataFrame:
    """Per community and currency: each day's revenue and the trailing 7 days."""
    rows = _success(txn).where(
        F.col("communityobjectid").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("transactioncreatedat").isNotNull()
    )
    daily = rows.groupBy(
        "communityobjectid", "currency", F.to_date("transactioncreatedat").alias("day")
    ).agg(F.sum("amount_paid").alias("day_revenue"))
    w = (
        Window.partitionBy("communityobjectid", "currency")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("revenue_7d", F.sum("day_revenue").over(w).cast("decimal(28,4)"))


def revenue_rollup(txn: DataFrame) -> DataFrame:
    """Counts and revenue by (month, type), month, year and overall.

    Payments are summed by month and type first, so ROLLUP repeats only these
    few rows; grouping_id tells a rolled-up NULL from a real NULL group.
    """
    rows = txn.select(*_ym(), F.col("purchasetype").alias("product_type"), "amount_paid")
    monthly = rows.groupBy("year", "month", "product_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_paid").alias("amount")
    )
    agg = monthly.rollup("year", "month", "product_type").agg(
        F.sum("n").alias("transactions"),
        F.sum("amount").cast(monthly.schema["amount"].dataType).alias("revenue"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, "type")
        .when(F.col("__gid") == 1, "month")
        .when(F.col("__gid") == 3, "year")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"), "year", "month", "product_type", "transactions", "revenue"
    )


def monthly_revenue_pivot(txn: DataFrame) -> DataFrame:
    """One row per month with successful revenue in columns by product type.

    Conditional sums give the fixed columns in one aggregation; no separate
    pass to find pivot values is needed.
    """
    rows = _success(txn).select(*_ym(), "purchasetype", "amount_paid")
    t = F.col("purchasetype")
    known = F.coalesce(t.isin(list(PIVOT_TYPES)), F.lit(False))
    aggs = [
        F.sum(F.when(t == value, F.col("amount_paid"))).alias(name)
        for value, name in PIVOT_TYPES.items()
    ]
    aggs.append(F.sum(F.when(~known, F.col("amount_paid"))).alias("other_revenue"))
    return rows.groupBy("year", "month").agg(*aggs)


def refund_and_chargeback_rates(txn: DataFrame) -> DataFrame:
    """Per month and type: refunded and charged-back payments and money."""
    rows = txn.select(
        *_ym(), F.col("purchasetype").alias("product_type"), "status", "transactiontype",
        "ischargeback", "amount_paid",
    )
    refunded = (F.col("status") == "Refunded") | (F.col("transactiontype") == "REFUND")
    return rows.groupBy("year", "month", "product_type").agg(
        F.count(F.lit(1)).alias("payments"),
        count_where(refunded).alias("refunded_rows"),
        count_where(F.col("ischargeback")).alias("chargeback_rows"),
        F.sum(F.when(F.col("amount_paid") < 0, F.col("amount_paid"))).alias("refunded_amount"),
        safe_percent(count_where(refunded), F.count(F.lit(1)), 2).alias("refund_pct"),
    )


def renewal_revenue_share(txn: DataFrame) -> DataFrame:
    """Per month and currency: subscription revenue from renewals."""
    rows = _success(txn).where(
        (F.col("purchasetype") == "SUBSCRIPTION") & F.col("transactioncreatedat").isNotNull()
    )
    renewal = F.col("isrenewalpayment")
    return rows.groupBy(*_ym(), "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        count_where(renewal).alias("renewals"),
        F.sum("amount_paid").alias("revenue"),
        F.sum(F.when(renewal, F.col("amount_paid"))).alias("renewal_revenue"),
        safe_percent(count_where(renewal), F.count(F.lit(1)), 2).alias("renewal_pct"),
    )


def payment_success_rates(txn: DataFrame) -> DataFrame:
    """Per provider and method: attempts, successes, retries and chargebacks."""
    rows = txn.where(F.col("status").isNotNull())
    ok = F.col("status") == SUCCESS
    return rows.groupBy("paymentprovider", "paymentmethod").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_where(ok).alias("successes"),
        safe_percent(count_where(ok), F.count(F.lit(1)), 2).alias("success_pct"),
        F.avg(F.col("retrycount").cast("double")).alias("avg_retry"),
        count_where(F.col("ischargeback")).alias("chargebacks"),
    )


def late_arrival_report(txn: DataFrame) -> DataFrame:
    """Per payment month: payments recorded over a day late, and their money."""
    rows = txn.where(
        F.col("transactioncreatedat").isNotNull() & F.col("createdat").isNotNull()
    )
    lag_us = F.unix_micros("createdat") - F.unix_micros("transactioncreatedat")
    rows = rows.select(*_ym(), lag_us.alias("lag_us"), "amount_paid")
    late = F.col("lag_us") > F.lit(86_400 * 1_000_000)
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(late).alias("late_rows"),
        F.floor(F.max("lag_us") / F.lit(86_400 * 1_000_000)).cast("bigint").alias("max_lag_days"),
        F.sum(F.when(late, F.col("amount_paid"))).alias("late_amount"),
    )


def top_learners_by_spend(txn: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` biggest spenders per settlement currency, ties kept."""
    rows = _success(txn).where(
        F.col("learnerobjectid").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("amount_paid").isNotNull()
    )
    spend = rows.groupBy("currency", "learnerobjectid").agg(
        F.sum("amount_paid").alias("spent"), F.count(F.lit(1)).alias("payments")
    )
    return top_k_with_ties(spend, ["currency"], [F.col("spent").desc()], k)


def top_products_by_purchases(txn: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products per year and product type, ties kept."""
    rows = _success(txn).where(
        F.col("entityobjectid").isNotNull() & F.col("transactioncreatedat").isNotNull()
    )
    counts = rows.groupBy(
        F.year("transactioncreatedat").alias("year"),
        F.col("purchasetype").alias("product_type"),
        "entityobjectid",
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("learnerobjectid").alias("buyers"),
    )
    return top_k_with_ties(counts, ["year", "product_type"], [F.col("purchases").desc()], k)


def _norm_currency(c: str):
    return F.upper(F.trim(F.col(c)))


def underpaid_transactions(txn: DataFrame, challenges: DataFrame, folders: DataFrame) -> DataFrame:
    """Successful product payments below the product's lowest minimum price.

    Prices are pre-aggregated to one minimum per (type, product, currency)
    before the join, so re-exported product versions never fan out payments.
    """
    prices = (
        challenges.select(F.lit("CHALLENGE").alias("ptype"), "_id", _norm_currency("currency").alias("cur"), "minamount")
        .unionByName(
            folders.select(
                F.lit("FOLDER").alias("ptype"), "_id", _norm_currency("currency").alias("cur"),
                parse_amount(F.col("minamount")).alias("minamount"),
            )
        )
        .groupBy("ptype", "_id", "cur")
        .agg(F.min("minamount").alias("min_price"))
        .where(F.col("min_price").isNotNull())
    )
    pays = _success(txn).where(
        F.col("purchasetype").isin("CHALLENGE", "FOLDER")
        & F.col("originalamount").isNotNull()
        & F.col("originalcurrency").isNotNull()
    ).select("_id", "purchasetype", "entityobjectid", "originalcurrency", "originalamount")
    joined = pays.join(
        prices,
        (pays["purchasetype"] == prices["ptype"])
        & (pays["entityobjectid"] == prices["_id"])
        & (_norm_currency("originalcurrency") == prices["cur"]),
        "inner",
    )
    return joined.where(F.col("originalamount") < F.col("min_price")).select(
        pays["_id"].alias("transaction_id"), "purchasetype", "entityobjectid",
        "originalcurrency", "originalamount", "min_price",
    )


def approx_distinct_learners_monthly(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct learners per month with HyperLogLog++ sketches.

    The sketches merge map-side, so the cost stays one pass with a tiny
    shuffle however many learners there are; ``rsd`` is the relative
    standard deviation of each estimate.
    """
    rows = txn.where(
        F.col("learnerobjectid").isNotNull() & F.col("transactioncreatedat").isNotNull()
    )
    return rows.groupBy(month_label("transactioncreatedat").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("learnerobjectid", rsd).alias("learners_estimate"),
    )


def approx_amount_quantiles(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful amounts per type and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most n / ``accuracy``; values are taken from the data.
    """
    rows = _success(txn).where(F.col("amount_paid") > 0)
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(F.col("purchasetype").alias("product_type"), "currency").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "product_type", "currency", "n",
        *[F.col("q")[i].cast("decimal(18,4)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_entities(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all payment rows.

    Counts per product are exact and combine map-side; the total is a
    scalar subquery, so no join or single-task window is needed.
    """
    total = txn.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = txn.where(F.col("entityobjectid").isNotNull()).groupBy("entityobjectid").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total).select(
        "entityobjectid", "est_rows", (F.col("est_rows") / total).alias("share")
    )


def _txn_cte() -> str:
    from learnerlake.plans.staging import STAGED_RAW_TRANSACTION_SQL

    return f"WITH txn AS ({STAGED_RAW_TRANSACTION_SQL}) "


_YM = (
    "CAST(year(transactioncreatedat) AS INTEGER) AS year, "
    "CAST(month(transactioncreatedat) AS INTEGER) AS month"
)

MONTHLY_REVENUE_BY_CURRENCY_SQL = _txn_cte() + f"""
SELECT {_YM}, currency, purchasetype AS product_type,
       count(*) AS payments, sum(amount_paid) AS revenue,
       count(DISTINCT learnerobjectid) AS learners
FROM txn WHERE status = 'Success' AND transactioncreatedat IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

COMMUNITY_REVENUE_MONTHLY_SQL = _txn_cte() + f"""
SELECT communityobjectid, {_YM}, currency,
       count(CASE WHEN status = 'Success' THEN 1 END) AS payments,
       sum(CASE WHEN status = 'Success' THEN amount_paid END) AS revenue,
       count(CASE WHEN status = 'Refunded' THEN 1 END) AS refunds,
       sum(CASE WHEN status = 'Refunded' THEN amount_paid END) AS refunded_amount,
       count(DISTINCT CASE WHEN status = 'Success' THEN learnerobjectid END) AS paying_learners
FROM txn WHERE transactioncreatedat IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = _txn_cte() + """
, daily AS (
  SELECT currency, CAST(transactioncreatedat AS DATE) AS day,
         count(*) AS payments, sum(amount_paid) AS revenue
  FROM txn WHERE status = 'Success' AND transactioncreatedat IS NOT NULL AND currency IS NOT NULL
  GROUP BY 1, 2)
SELECT currency, day, payments, revenue,
       sum(revenue) OVER (PARTITION BY currency ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM daily
"""

REVENUE_ROLLUP_SQL = _txn_cte() + """
, base AS (SELECT CAST(year(transactioncreatedat) AS INTEGER) AS year,
                  CAST(month(transactioncreatedat) AS INTEGER) AS month,
                  purchasetype AS product_type, amount_paid FROM txn)
SELECT 'type' AS level, year, month, product_type, count(*) AS transactions, sum(amount_paid) AS revenue FROM base GROUP BY 2, 3, 4
UNION ALL
SELECT 'month', year, month, NULL, count(*), sum(amount_paid) FROM base GROUP BY 2, 3
UNION ALL
SELECT 'year', year, NULL, NULL, count(*), sum(amount_paid) FROM base GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), sum(amount_paid) FROM base
"""

MONTHLY_REVENUE_PIVOT_SQL = _txn_cte() + f"""
SELECT {_YM},
       sum(CASE WHEN purchasetype = 'CHALLENGE' THEN amount_paid END) AS challenge_revenue,
       sum(CASE WHEN purchasetype = 'FOLDER' THEN amount_paid END) AS folder_revenue,
       sum(CASE WHEN purchasetype = 'EVENT' THEN amount_paid END) AS event_revenue,
       sum(CASE WHEN purchasetype = 'SUBSCRIPTION' THEN amount_paid END) AS subscription_revenue,
       sum(CASE WHEN coalesce(purchasetype IN ('CHALLENGE', 'FOLDER', 'EVENT', 'SUBSCRIPTION'), false)
                THEN NULL ELSE amount_paid END) AS other_revenue
FROM txn WHERE status = 'Success'
GROUP BY 1, 2
"""

REFUND_AND_CHARGEBACK_RATES_SQL = _txn_cte() + f"""
SELECT {_YM}, purchasetype AS product_type,
       count(*) AS payments,
       count(CASE WHEN status = 'Refunded' OR transactiontype = 'REFUND' THEN 1 END) AS refunded_rows,
       count(CASE WHEN ischargeback THEN 1 END) AS chargeback_rows,
       sum(CASE WHEN amount_paid < 0 THEN amount_paid END) AS refunded_amount,
       round(count(CASE WHEN status = 'Refunded' OR transactiontype = 'REFUND' THEN 1 END) / count(*) * 100, 2) AS refund_pct
FROM txn GROUP BY 1, 2, 3
"""

RENEWAL_REVENUE_SHARE_SQL = _txn_cte() + f"""
SELECT {_YM}, currency,
       count(*) AS payments,
       count(CASE WHEN isrenewalpayment THEN 1 END) AS renewals,
       sum(amount_paid) AS revenue,
       sum(CASE WHEN isrenewalpayment THEN amount_paid END) AS renewal_revenue,
       round(count(CASE WHEN isrenewalpayment THEN 1 END) / count(*) * 100, 2) AS renewal_pct
FROM txn
WHERE purchasetype = 'SUBSCRIPTION' AND status = 'Success' AND transactioncreatedat IS NOT NULL
GROUP BY 1, 2, 3
"""

PAYMENT_SUCCESS_RATES_SQL = _txn_cte() + """
SELECT paymentprovider, paymentmethod,
       count(*) AS attempts,
       count(CASE WHEN status = 'Success' THEN 1 END) AS successes,
       round(count(CASE WHEN status = 'Success' THEN 1 END) / count(*) * 100, 2) AS success_pct,
       avg(CAST(retrycount AS DOUBLE)) AS avg_retry,
       count(CASE WHEN ischargeback THEN 1 END) AS chargebacks
FROM txn WHERE status IS NOT NULL
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = _txn_cte() + f"""
, lagged AS (
  SELECT {_YM}, amount_paid,
         epoch_us(createdat) - epoch_us(transactioncreatedat) AS lag_us
  FROM txn WHERE transactioncreatedat IS NOT NULL AND createdat IS NOT NULL)
SELECT year, month, count(*) AS rows,
       count(CASE WHEN lag_us > 86400000000 THEN 1 END) AS late_rows,
       CAST(floor(max(lag_us) / 86400000000) AS BIGINT) AS max_lag_days,
       sum(CASE WHEN lag_us > 86400000000 THEN amount_paid END) AS late_amount
FROM lagged GROUP BY 1, 2
"""

TOP_LEARNERS_BY_SPEND_SQL = _txn_cte() + """
, spend AS (
  SELECT currency, learnerobjectid, sum(amount_paid) AS spent, count(*) AS payments
  FROM txn
  WHERE status = 'Success' AND learnerobjectid IS NOT NULL AND currency IS NOT NULL AND amount_paid IS NOT NULL
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY currency ORDER BY spent DESC) AS INTEGER) AS rank FROM spend)
SELECT * FROM ranked WHERE rank <= 20
"""
