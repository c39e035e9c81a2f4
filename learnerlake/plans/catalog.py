"""Product catalogue jobs: events, folders, access grants, communities and
references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.functions.metrics import count_where
from learnerlake.functions.parse import parse_timestamp
from learnerlake.operators.enrich import union_by_name

SUCCESS = "Success"


def _known(df: DataFrame, key: str, ids: DataFrame, out: str) -> DataFrame:
    """Flag rows whose ``key`` is some ``_id`` of ``ids`` (no fan-out)."""
    distinct_ids = ids.select(F.col("_id").alias("__id")).distinct()
    flagged = df.join(distinct_ids, df[key] == distinct_ids["__id"], "left")
    return flagged.withColumn(out, F.col("__id").isNotNull()).drop("__id")


def event_attendance_summary(attendees: DataFrame, events_raw: DataFrame) -> DataFrame:
    """Per live event: bookings, learners, tickets, attended, cancelled, money."""
    agg = attendees.groupBy("eventobjectid").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("learnerobjectid").alias("learners"),
        F.sum("quantity").cast("bigint").alias("tickets"),
        count_where(F.col("status") == "ATTENDED").alias("attended"),
        count_where(F.col("status") == "CANCELLED").alias("cancelled"),
        F.sum("amount").cast("bigint").alias("booked_amount"),
    )
    return _known(agg, "eventobjectid", events_raw, "known_event")


def _split_list(col: str):
    return F.explode(F.split(F.col(col), ",", -1))


def event_payment_method_usage(events: DataFrame) -> DataFrame:
    """Per payment method: distinct events and active events offering it."""
    rows = events.select("_id", "isactive", _split_list("paymentmethod_values").alias("method"))
    rows = rows.where(F.col("method") != "")
    return rows.groupBy("method").agg(
        F.count_distinct("_id").alias("events"),
        F.count_distinct(F.when(F.col("isactive"), F.col("_id"))).alias("active_events"),
    )


def country_price_offers(folders: DataFrame, events: DataFrame) -> DataFrame:
    """Per product kind and country: distinct products with a country price."""
    rows = folders.select(F.lit("folder").alias("product_kind"), "_id", "countryprice_countries").unionByName(
        events.select(F.lit("event").alias("product_kind"), "_id", "countryprice_countries")
    )
    rows = rows.select("product_kind", "_id", _split_list("countryprice_countries").alias("country"))
    return (
        rows.where(F.col("country") != "")
        .groupBy("product_kind", "country")
        .agg(F.count_distinct("_id").alias("products"))
    )


def folder_access_summary(access_raw: DataFrame, folders_raw: DataFrame) -> DataFrame:
    """Per folder: grants, learners, active grants, first grant, last access."""
    agg = access_raw.groupBy("folderobjectid").agg(
        F.count(F.lit(1)).alias("grants"),
        F.count_distinct("learnerobjectid").alias("learners"),
        count_where(F.col("status") == "ACTIVE").alias("active_grants"),
        F.min(parse_timestamp("createdat")).alias("first_grant"),
        F.max(parse_timestamp("lastaccessedat")).alias("last_access"),
    )
    return _known(agg, "folderobjectid", folders_raw, "known_folder")


def paid_without_access(txn: DataFrame, access_raw: DataFrame) -> DataFrame:
    """Learner and folder pairs with a successful folder payment but no grant."""
    pays = txn.where(
        (F.col("status") == SUCCESS)
        & (F.col("purchasetype") == "FOLDER")
        & F.col("learnerobjectid").isNotNull()
        & F.col("entityobjectid").isNotNull()
    )
    pairs = pays.groupBy("learnerobjectid", F.col("entityobjectid").alias("folderobjectid")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("transactioncreatedat").alias("first_paid"),
    )
    grants = access_raw.select("learnerobjectid", "folderobjectid").distinct()
    return pairs.join(grants, ["learnerobjectid", "folderobjectid"], "left_anti")


def access_without_payment(access_raw: DataFrame, txn: DataFrame) -> DataFrame:
    """Purchased folder grants with no successful folder payment behind them."""
    grants = access_raw.where(
        (F.col("accesstype") == "PURCHASED")
        & F.col("learnerobjectid").isNotNull()
        & F.col("folderobjectid").isNotNull()
    )
    paid = (
        txn.where((F.col("status") == SUCCESS) & (F.col("purchasetype") == "FOLDER"))
        .select("learnerobjectid", F.col("entityobjectid").alias("folderobjectid"))
        .distinct()
    )
    unpaid = grants.join(paid, ["learnerobjectid", "folderobjectid"], "left_anti")
    return unpaid.select("_id", "learnerobjectid", "folderobjectid", parse_timestamp("createdat").alias("createdat"))


def community_catalog_summary(
    challenges_raw: DataFrame,
    folders_raw: DataFrame,
    events_raw: DataFrame,
    participants_raw: DataFrame,
    txn: DataFrame,
) -> DataFrame:
    """Per community: products sold, enrolments and successfully paying learners.

    Each table is aggregated on its own and the small results are unioned,
    so no distinct count needs a row expansion.
    """
    metrics = ["challenges", "folders", "events", "enrolments", "paying_learners"]

    def one(df: DataFrame, metric: str, value) -> DataFrame:
        agg = df.where(F.col("communityobjectid").isNotNull()).groupBy("communityobjectid").agg(
            value.alias(metric)
        )
        return agg.select(
            "communityobjectid",
            *[(F.col(m) if m == metric else F.lit(0)).cast("bigint").alias(m) for m in metrics],
        )

    parts = [
        one(challenges_raw, "challenges", F.count_distinct("_id")),
        one(folders_raw, "folders", F.count_distinct("_id")),
        one(events_raw, "events", F.count_distinct("_id")),
        one(participants_raw, "enrolments", F.count(F.lit(1))),
        one(
            txn,
            "paying_learners",
            F.count_distinct(F.when(F.col("status") == SUCCESS, F.col("learnerobjectid"))),
        ),
    ]
    return union_by_name(parts).groupBy("communityobjectid").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in metrics]
    )


#: Which column of which table refers to which other table.
REFERENCES = [
    ("challenge_participants", "programobjectid", "challenge"),
    ("event_attendees", "eventobjectid", "live_events"),
    ("folder_access", "folderobjectid", "folder"),
    ("raw_transaction", "entityobjectid", "challenge"),
    ("raw_transaction", "entityobjectid", "folder"),
    ("raw_transaction", "entityobjectid", "live_events"),
]


def orphan_references(
    challenges_raw: DataFrame,
    participants_raw: DataFrame,
    events_raw: DataFrame,
    attendees_raw: DataFrame,
    folders_raw: DataFrame,
    access_raw: DataFrame,
    txn_raw: DataFrame,
) -> DataFrame:
    """Six references and how many of their rows and keys point nowhere.

    Each table is read once.  References are counted per value first (map-side)
    and then meet the ids of all parents in one join, so a hot reference costs
    one row.
    """
    names = ["child_table", "child_column", "parent_table"]
    t = F.col("purchasetype")
    bought = F.when(t == "CHALLENGE", "challenge").when(t == "FOLDER", "folder").when(t == "EVENT", "live_events")
    children = [
        df.select(F.lit(table).alias(names[0]), F.lit(column).alias(names[1]), parent.alias(names[2]), F.col(column).alias("ref"))
        for df, table, column, parent in (
            (participants_raw, "challenge_participants", "programobjectid", F.lit("challenge")),
            (attendees_raw, "event_attendees", "eventobjectid", F.lit("live_events")),
            (access_raw, "folder_access", "folderobjectid", F.lit("folder")),
            (txn_raw, "raw_transaction", "entityobjectid", bought),
        )
    ]
    parents = [
        df.select(F.lit(table).alias("parent_table"), F.col("_id").alias("ref"))
        for df, table in ((challenges_raw, "challenge"), (folders_raw, "folder"), (events_raw, "live_events"))
    ]
    refs = union_by_name(children).where("ref is not null and parent_table is not null")
    refs = refs.groupBy(*names, "ref").agg(F.count(F.lit(1)).alias("n"))
    ids = union_by_name(parents).distinct().withColumn("__hit", F.lit(True))
    orphan = F.col("__hit").isNull()
    found = refs.join(ids, ["parent_table", "ref"], "left").groupBy(*names).agg(
        F.sum("n").alias("child_rows"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        count_where(orphan).alias("orphan_keys"),
    )
    listed = txn_raw.sparkSession.createDataFrame(REFERENCES, names)  # also those without any row
    counts = ["child_rows", "orphan_rows", "orphan_keys"]
    return listed.join(found, names, "left").select(
        *names, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)
    )


def _sql(expr_rule: str, col: str) -> str:
    from learnerlake.functions.sql_rules import SQL_RULES

    return SQL_RULES[expr_rule](col)


def _txn_cte() -> str:
    from learnerlake.plans.staging import STAGED_RAW_TRANSACTION_SQL

    return f"WITH txn AS ({STAGED_RAW_TRANSACTION_SQL}) "


EVENT_ATTENDANCE_SUMMARY_SQL = f"""
WITH a AS (SELECT eventobjectid, learnerobjectid, status,
                  {_sql("I", "amount")} AS amount, {_sql("I", "quantity")} AS quantity
           FROM event_attendees)
SELECT eventobjectid, count(*) AS bookings, count(DISTINCT learnerobjectid) AS learners,
       CAST(sum(quantity) AS BIGINT) AS tickets,
       count(CASE WHEN status = 'ATTENDED' THEN 1 END) AS attended,
       count(CASE WHEN status = 'CANCELLED' THEN 1 END) AS cancelled,
       CAST(sum(amount) AS BIGINT) AS booked_amount,
       coalesce(eventobjectid IN (SELECT _id FROM live_events), false) AS known_event
FROM a GROUP BY eventobjectid
"""

FOLDER_ACCESS_SUMMARY_SQL = f"""
SELECT folderobjectid, count(*) AS grants, count(DISTINCT learnerobjectid) AS learners,
       count(CASE WHEN status = 'ACTIVE' THEN 1 END) AS active_grants,
       min({_sql("T", "createdat")}) AS first_grant,
       max({_sql("T", "lastaccessedat")}) AS last_access,
       coalesce(folderobjectid IN (SELECT _id FROM folder), false) AS known_folder
FROM folder_access GROUP BY folderobjectid
"""

PAID_WITHOUT_ACCESS_SQL = _txn_cte() + """
SELECT learnerobjectid, entityobjectid AS folderobjectid, count(*) AS payments,
       min(transactioncreatedat) AS first_paid
FROM txn
WHERE status = 'Success' AND purchasetype = 'FOLDER'
  AND learnerobjectid IS NOT NULL AND entityobjectid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM folder_access g
                  WHERE g.learnerobjectid = txn.learnerobjectid AND g.folderobjectid = txn.entityobjectid)
GROUP BY 1, 2
"""

ACCESS_WITHOUT_PAYMENT_SQL = _txn_cte() + f"""
SELECT g._id, g.learnerobjectid, g.folderobjectid, {_sql("T", "g.createdat")} AS createdat
FROM folder_access g
WHERE g.accesstype = 'PURCHASED' AND g.learnerobjectid IS NOT NULL AND g.folderobjectid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txn
                  WHERE txn.status = 'Success' AND txn.purchasetype = 'FOLDER'
                    AND txn.learnerobjectid = g.learnerobjectid AND txn.entityobjectid = g.folderobjectid)
"""
