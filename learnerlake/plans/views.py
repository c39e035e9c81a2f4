"""The dashboard views over staging, and the per-learner view combining two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.functions.metrics import (
    amount_predicates,
    count_where,
    distinct_values,
    percent_where,
)
from learnerlake.functions.parse import calendar_parts
from learnerlake.operators.conform import sort_rows
from learnerlake.operators.enrich import matching_rows, share_of_total
from learnerlake.sources.store import Store


def learner_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Per learner and product type: counts, spend, statuses, first and last."""
    paid, _, unpaid = amount_predicates("amount_paid")
    return (
        transactions.groupBy("learnerobjectid", F.col("purchasetype").alias("product_type"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            count_where(paid).alias("paid_transactions"),
            count_where(unpaid).alias("unpaid_transactions"),
            F.sum("amount_paid").alias("total_amount_spent"),
            distinct_values("status").alias("transaction_statuses"),
            F.min("transactioncreatedat").alias("first_transaction"),
            F.max("transactioncreatedat").alias("last_transaction"),
        )
    )


def learner_free_product_actions(participants: DataFrame, challenges: DataFrame) -> DataFrame:
    """Per learner: distinct free challenges joined, their titles, first/last join.

    Free means ``minamount = 0``; NULL is not free and ``amount`` is ignored.
    """
    free = challenges.select("_id", "title", "minamount")
    joined = matching_rows(
        participants.select("learnerobjectid", "programobjectid", "joined_date"),
        free,
        fk="programobjectid",
        pk="_id",
        where=F.col("minamount") == 0,
    )
    return joined.groupBy("learnerobjectid").agg(
        F.count_distinct("programobjectid").alias("free_challenges_joined"),
        distinct_values("title").alias("challenge_titles"),
        F.min("joined_date").alias("first_joined_date"),
        F.max("joined_date").alias("last_joined_date"),
    )


def _calendar(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        *calendar_parts("transactioncreatedat"),
        F.col("purchasetype").alias("product_type"),
        "amount_paid",
    )


def product_type_contribution_monthly(transactions: DataFrame) -> DataFrame:
    """Per year, month and type: actions, paid/free counts and percentages.

    "Free" here includes NULL amounts; negatives are neither, so the two
    percentages need not sum to 100.
    """
    paid, _, unpaid = amount_predicates("amount_paid")
    monthly = (
        _calendar(transactions)
        .groupBy("year", "month", "product_type")
        .agg(
            F.count(F.lit(1)).alias("total_product_actions"),
            count_where(paid).alias("paid_product_actions"),
            count_where(unpaid).alias("free_product_actions"),
            percent_where(paid).alias("paid_percentage"),
            percent_where(unpaid).alias("free_percentage"),
        )
    )
    return sort_rows(monthly, ["year", "month", "product_type"])


def monthly_product_counts(transactions: DataFrame) -> DataFrame:
    """Per year, month and type: rows, paid and free counts and revenue."""
    paid, free, _ = amount_predicates("amount_paid")
    return (
        _calendar(transactions)
        .groupBy("year", "month", "product_type")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            count_where(paid).alias("paid_count"),
            count_where(free).alias("free_count"),
            F.sum("amount_paid").alias("total_revenue"),
        )
    )


def product_contribution_summary(transactions: DataFrame) -> DataFrame:
    """Monthly counts and revenue with each group's share of all revenue.

    "Free" here is exactly zero.  The share is of the all-time total, taken
    after aggregation over the few (month, type) groups.
    """
    return share_of_total(monthly_product_counts(transactions), "total_revenue", "revenue_percent")


def member_insights(summary: DataFrame, free_actions: DataFrame) -> DataFrame:
    """One row per learner combining the transaction summary and free joins.

    Learners match NULL-safely, so the NULL learner is one row too.
    """
    per_learner = summary.groupBy("learnerobjectid").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("paid_transactions").alias("paid_transactions"),
        F.sum("total_amount_spent").alias("total_amount_spent"),
        distinct_values("product_type").alias("product_types"),
        F.min("first_transaction").alias("first_transaction"),
    )
    free = free_actions.select(
        F.col("learnerobjectid").alias("__learner"),
        "free_challenges_joined",
        F.col("first_joined_date").alias("first_free_join"),
    )
    joined = per_learner.join(
        free, per_learner["learnerobjectid"].eqNullSafe(free["__learner"]), "full_outer"
    )
    in_summary = per_learner["learnerobjectid"].isNotNull() | F.col("total_transactions").isNotNull()
    return joined.select(
        F.when(in_summary, per_learner["learnerobjectid"]).otherwise(F.col("__learner")).alias("learnerobjectid"),
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("paid_transactions"), F.lit(0)).cast("bigint").alias("paid_transactions"),
        F.col("total_amount_spent").cast("decimal(28,4)").alias("total_amount_spent"),
        F.coalesce(F.col("product_types"), F.array().cast("array<string>")).alias("product_types"),
        "first_transaction",
        F.coalesce(F.col("free_challenges_joined"), F.lit(0)).cast("bigint").alias("free_challenges_joined"),
        "first_free_join",
    )


# The views as Spark SQL over the staging tables named in braces, for stores to keep.
VIEW_QUERIES = {
    "learner_transaction_summary": """
        SELECT learnerobjectid, purchasetype AS product_type,
               count(*) AS total_transactions,
               count_if(amount_paid > 0) AS paid_transactions,
               count_if(amount_paid = 0 OR amount_paid IS NULL) AS unpaid_transactions,
               sum(amount_paid) AS total_amount_spent,
               sort_array(collect_set(status)) AS transaction_statuses,
               min(transactioncreatedat) AS first_transaction,
               max(transactioncreatedat) AS last_transaction
        FROM {raw_transaction}
        GROUP BY learnerobjectid, purchasetype""",
    "learner_free_product_actions": """
        SELECT p.learnerobjectid,
               count(DISTINCT p.programobjectid) AS free_challenges_joined,
               sort_array(collect_set(c.title)) AS challenge_titles,
               min(p.joined_date) AS first_joined_date,
               max(p.joined_date) AS last_joined_date
        FROM {challenge_participants} p JOIN {challenge} c ON p.programobjectid = c._id
        WHERE c.minamount = 0
        GROUP BY p.learnerobjectid""",
    "product_type_contribution_monthly": """
        SELECT year(transactioncreatedat) AS year, month(transactioncreatedat) AS month,
               purchasetype AS product_type,
               count(*) AS total_product_actions,
               count_if(amount_paid > 0) AS paid_product_actions,
               count_if(amount_paid = 0 OR amount_paid IS NULL) AS free_product_actions,
               round(count_if(amount_paid > 0) / count(*) * 100, 2) AS paid_percentage,
               round(count_if(amount_paid = 0 OR amount_paid IS NULL) / count(*) * 100, 2) AS free_percentage
        FROM {raw_transaction}
        GROUP BY 1, 2, 3
        ORDER BY 1, 2, 3""",
    "product_contribution_summary": """
        SELECT *, try_divide(CAST(total_revenue AS double), CAST(sum(total_revenue) OVER () AS double)) * 100
                  AS revenue_percent
        FROM (
            SELECT year(transactioncreatedat) AS year, month(transactioncreatedat) AS month,
                   purchasetype AS product_type,
                   count(*) AS total_transactions,
                   count_if(amount_paid > 0) AS paid_count,
                   count_if(amount_paid = 0) AS free_count,
                   sum(amount_paid) AS total_revenue
            FROM {raw_transaction}
            GROUP BY 1, 2, 3
        )""",
    "member_insights": """
        WITH paid AS (
            SELECT learnerobjectid,
                   sum(total_transactions) AS total_transactions,
                   sum(paid_transactions) AS paid_transactions,
                   sum(total_amount_spent) AS total_amount_spent,
                   sort_array(collect_set(product_type)) AS product_types,
                   min(first_transaction) AS first_transaction
            FROM {learner_transaction_summary}
            GROUP BY learnerobjectid
        )
        SELECT coalesce(p.learnerobjectid, f.learnerobjectid) AS learnerobjectid,
               coalesce(p.total_transactions, 0) AS total_transactions,
               coalesce(p.paid_transactions, 0) AS paid_transactions,
               CAST(p.total_amount_spent AS decimal(28,4)) AS total_amount_spent,
               coalesce(p.product_types, CAST(array() AS array<string>)) AS product_types,
               p.first_transaction,
               coalesce(f.free_challenges_joined, 0) AS free_challenges_joined,
               f.first_joined_date AS first_free_join
        FROM paid p FULL OUTER JOIN {learner_free_product_actions} f
          ON p.learnerobjectid <=> f.learnerobjectid""",
}


def publish_dashboard_views(store: Store) -> None:
    """Publish the dashboard views in the store, where any later session finds them by name."""
    for name, query in VIEW_QUERIES.items():
        store.publish_view(name, query)


def _tables(spark, root):
    from learnerlake.plans.tables import Tables

    return Tables(spark, root)


def run_learner_transaction_summary(spark, root: str) -> DataFrame:
    """Register and return the view ``learner_transaction_summary``."""
    from learnerlake.sources.store import publish_view

    t = _tables(spark, root)
    return publish_view(learner_transaction_summary(t.transactions), "learner_transaction_summary")


def run_learner_free_product_actions(spark, root: str) -> DataFrame:
    """Register and return the view ``learner_free_product_actions``."""
    from learnerlake.sources.store import publish_view

    t = _tables(spark, root)
    return publish_view(
        learner_free_product_actions(t.participants, t.challenges), "learner_free_product_actions"
    )


def run_product_type_contribution_monthly(spark, root: str) -> DataFrame:
    """Register and return the view ``product_type_contribution_monthly``."""
    from learnerlake.sources.store import publish_view

    t = _tables(spark, root)
    return publish_view(
        product_type_contribution_monthly(t.transactions), "product_type_contribution_monthly"
    )


def run_product_contribution_summary(spark, root: str) -> DataFrame:
    """Register and return the view ``product_contribution_summary``."""
    from learnerlake.sources.store import publish_view

    t = _tables(spark, root)
    return publish_view(product_contribution_summary(t.transactions), "product_contribution_summary")


def run_member_insights(spark, root: str) -> DataFrame:
    """Register and return the per-learner view ``member_insights``."""
    from learnerlake.sources.store import publish_view

    t = _tables(spark, root)
    summary = learner_transaction_summary(t.transactions)
    free = learner_free_product_actions(t.participants, t.challenges)
    return publish_view(member_insights(summary, free), "member_insights")


def _txn_cte() -> str:
    from learnerlake.plans.staging import STAGED_RAW_TRANSACTION_SQL

    return f"WITH txn AS ({STAGED_RAW_TRANSACTION_SQL}) "


def _free_cte() -> str:
    from learnerlake.plans.staging import STAGED_CHALLENGE_SQL, STAGED_PARTICIPANTS_SQL

    return f"cp AS ({STAGED_PARTICIPANTS_SQL}), c AS ({STAGED_CHALLENGE_SQL}) "


LEARNER_TRANSACTION_SUMMARY_SQL = _txn_cte() + """
SELECT learnerobjectid, purchasetype AS product_type,
       count(*) AS total_transactions,
       count(CASE WHEN amount_paid > 0 THEN 1 END) AS paid_transactions,
       count(CASE WHEN amount_paid = 0 OR amount_paid IS NULL THEN 1 END) AS unpaid_transactions,
       sum(amount_paid) AS total_amount_spent,
       coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS transaction_statuses,
       min(transactioncreatedat) AS first_transaction,
       max(transactioncreatedat) AS last_transaction
FROM txn GROUP BY learnerobjectid, purchasetype
"""

LEARNER_FREE_PRODUCT_ACTIONS_SQL = "WITH " + _free_cte() + """
SELECT cp.learnerobjectid,
       count(DISTINCT cp.programobjectid) AS free_challenges_joined,
       coalesce(list(DISTINCT c.title ORDER BY c.title) FILTER (WHERE c.title IS NOT NULL), []) AS challenge_titles,
       min(cp.joined_date) AS first_joined_date,
       max(cp.joined_date) AS last_joined_date
FROM cp JOIN c ON cp.programobjectid = c._id
WHERE c.minamount = 0
GROUP BY cp.learnerobjectid
"""

PRODUCT_TYPE_CONTRIBUTION_MONTHLY_SQL = _txn_cte() + """
SELECT CAST(year(transactioncreatedat) AS INTEGER) AS year,
       CAST(month(transactioncreatedat) AS INTEGER) AS month,
       purchasetype AS product_type,
       count(*) AS total_product_actions,
       count(CASE WHEN amount_paid > 0 THEN 1 END) AS paid_product_actions,
       count(CASE WHEN amount_paid = 0 OR amount_paid IS NULL THEN 1 END) AS free_product_actions,
       round(count(CASE WHEN amount_paid > 0 THEN 1 END) / count(*) * 100, 2) AS paid_percentage,
       round(count(CASE WHEN amount_paid = 0 OR amount_paid IS NULL THEN 1 END) / count(*) * 100, 2) AS free_percentage
FROM txn GROUP BY 1, 2, 3
ORDER BY year NULLS FIRST, month NULLS FIRST, product_type NULLS FIRST
"""

PRODUCT_CONTRIBUTION_SUMMARY_SQL = _txn_cte() + """
SELECT CAST(year(transactioncreatedat) AS INTEGER) AS year,
       CAST(month(transactioncreatedat) AS INTEGER) AS month,
       purchasetype AS product_type,
       count(*) AS total_transactions,
       count(CASE WHEN amount_paid > 0 THEN 1 END) AS paid_count,
       count(CASE WHEN amount_paid = 0 THEN 1 END) AS free_count,
       sum(amount_paid) AS total_revenue,
       CAST(sum(amount_paid) AS DOUBLE) / nullif(CAST(sum(sum(amount_paid)) OVER () AS DOUBLE), 0) * 100 AS revenue_percent
FROM txn GROUP BY 1, 2, 3
"""
