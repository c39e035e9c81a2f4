"""Data-quality audits over the raw exports and their staged form."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnerlake.functions.json import (
    COUNTRY_PRICE_ELEMENT,
    ITEM_ELEMENT,
    PAYMENT_METHOD_ELEMENT,
    json_shape,
    parse_json_array,
)
from learnerlake.functions.metrics import count_where
from learnerlake.functions.parse import CLAMP_HIGH, CLAMP_LOW, clamp_timestamp, parse_amount, parse_timestamp
from learnerlake.operators.conform import RULES
from learnerlake.operators.enrich import union_by_name
from learnerlake.plans import staging

# Raw columns parsed by the staging jobs, with their parse rule.
PARSED_COLUMNS: dict[str, dict[str, str]] = {
    "challenge": {
        "createdat": "T", "updatedat": "T", "starttime": "T", "endtime": "T",
        "amount": "M", "suggestedamount": "M", "minamount": "M",
        "durationindays": "I", "checkpointdurationindays": "I",
        "stepbystepunlocking": "B", "areallcheckpointsnotempty": "B",
        "enablecheckpointsubmissionafterdeadline": "B",
    },
    "challenge_participants": {
        "joineddate": "T", "createdat": "T", "updatedat": "T", "completeddate": "T",
        "declaredwinnerdate": "T", "kickedoutdate": "T",
        "completionpoint": "I", "totalpoints": "I",
    },
    "live_events": {
        "starttime": "T", "endtime": "T", "isactive": "B",
        "suggestedamount": "M", "minamount": "M",
    },
    "event_attendees": {"amount": "I", "quantity": "I"},
    "raw_transaction": {
        "transactioncreatedat": "T", "createdat": "T", "updatedat": "T",
        "originalamount": "M", "amount_paid": "M", "retrycount": "I",
        "isrenewalpayment": "B", "ischargeback": "B",
    },
}

# Columns the staging and report jobs name, per raw table; ``True`` marks a
# column whose absence fails a staging job.
EXPECTED_COLUMNS: dict[str, dict[str, bool]] = {
    "challenge": {
        **{c: True for c in PARSED_COLUMNS["challenge"]},
        **{c: False for c in ["_id", "title", "currency", "communityobjectid", "pricetype"]},
    },
    "challenge_participants": {
        **{c: True for c in PARSED_COLUMNS["challenge_participants"]},
        "items": True,
        **{c: False for c in ["learnerobjectid", "programobjectid", "status"]},
    },
    "live_events": {
        "starttime": True, "endtime": True,
        **{c: False for c in ["isactive", "suggestedamount", "minamount", "paymentmethods", "countrywiseprice"]},
        **{
            c: False
            for c in staging.EVENT_COLUMNS
            if c not in ("start_time", "end_time") and not c.startswith(("paymentmethod_", "countryprice_"))
            and c not in ("isactive", "suggestedamount", "minamount")
            # Staging fills these in where they are absent, but no job reads them.
            and c not in ("communityobjectid", "createdat", "updatedat")
        },
    },
    "event_attendees": {"amount": False, "quantity": False},
    "folder": {
        c: False
        for c in ["_id", "title", "currency", "communityobjectid", "minamount",
                  "suggestedamount", "amount", "pricetype", "countrywiseprice"]
    },
    "folder_access": {},
    "raw_transaction": {
        **{c: True for c in PARSED_COLUMNS["raw_transaction"]},
        **{
            c: False
            for c in ["_id", "transactiontype", "purchasetype", "entityobjectid",
                      "communityobjectid", "learnerobjectid", "originalcurrency", "currency",
                      "status", "paymentprovider", "paymentmethod", "paymentbrand"]
        },
    },
}

# Currency columns audited for codes that are not three upper-case letters.
CURRENCY_COLUMNS = [
    ("challenge", "currency"),
    ("live_events", "currency"),
    ("event_attendees", "currency"),
    ("folder", "currency"),
    ("raw_transaction", "originalcurrency"),
    ("raw_transaction", "currency"),
]

# JSON columns audited by shape and parse result, with their element schema.
JSON_COLUMNS = [
    ("challenge_participants", "items", ITEM_ELEMENT),
    ("live_events", "paymentmethods", PAYMENT_METHOD_ELEMENT),
    ("live_events", "countrywiseprice", COUNTRY_PRICE_ELEMENT),
    ("folder", "countrywiseprice", COUNTRY_PRICE_ELEMENT),
]


def column_parse_failures(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and parsed column: non-NULL raw values and parse failures.

    One aggregation per table computes every column's counts in one scan;
    the wide result is then unpivoted into one row per column.
    """
    parts = []
    for table, cols in PARSED_COLUMNS.items():
        df = raw[table]
        aggs = []
        for col, rule in cols.items():
            c = F.col(col)
            aggs.append(F.count(c).alias(f"{col}__n"))
            aggs.append(count_where(c.isNotNull() & RULES[rule](c).isNull()).alias(f"{col}__f"))
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{col}', '{rule}', `{col}__n`, `{col}__f`" for col, rule in cols.items()
        )
        long = wide.selectExpr(
            f"stack({len(cols)}, {stack}) as (column_name, rule, non_null_values, failed_values)"
        )
        parts.append(long.select(F.lit(table).alias("table_name"), "*"))
    out = union_by_name(parts)
    return out.withColumn(
        "failed_share",
        F.try_divide(F.col("failed_values").cast("double"), F.col("non_null_values").cast("double")),
    )


def _row_key(df: DataFrame) -> Column:
    """A SHA-256 of the whole row, so that only ids and keys are shuffled.

    Each value has its length before it and NULL has none, so no two different
    rows give the same text.
    """
    text = lambda c: F.coalesce(F.concat(F.length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(text, df.columns)), 256).alias("__row")


def duplicate_row_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, recurring ids and extra versions.

    Rows are first counted per distinct row (NULL equals NULL), then per
    ``_id``; both steps are partial aggregations.
    """
    parts = []
    for table, df in raw.items():
        per_row = df.select("_id", _row_key(df)).groupBy("_id", "__row").agg(F.count(F.lit(1)).alias("__n"))
        per_id = per_row.groupBy("_id").agg(
            F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(
            per_id.agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.sum("versions").cast("bigint").alias("distinct_rows"),
                count_where(F.col("rows") > 1).alias("repeated_ids"),
                F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_with_repeated_id"),
                (F.sum("versions") - F.count(F.lit(1))).cast("bigint").alias("extra_versions"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return union_by_name(parts)


def repeated_transaction_ids(txn: DataFrame) -> DataFrame:
    """Payment ids found in two or more staged rows, with versions and statuses."""
    narrow = txn.select("_id", "status", "updatedat", _row_key(txn))
    per_row = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_row.groupBy("_id").agg(
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.min("updatedat").alias("first_updatedat"),
        F.max("updatedat").alias("last_updatedat"),
    )
    return per_id.where(F.col("row_count") >= 2)


def json_payload_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per JSON column: NULL, array, object, rejected and malformed cells."""
    parts = []
    for table, col, element in JSON_COLUMNS:
        df = raw[table]
        c = F.col(col)
        shape = json_shape(c)
        parsed = parse_json_array(c, element)
        ok = parsed.isNotNull()
        rows = df.select(c.isNull().alias("is_null"), shape.alias("shape"), ok.alias("ok"), F.array_size(parsed).alias("n"))
        shaped = F.col("shape").isNotNull()
        parts.append(
            rows.agg(
                count_where(F.col("is_null")).alias("null_cells"),
                count_where((F.col("shape") == "array") & F.col("ok")).alias("array_cells"),
                count_where((F.col("shape") == "object") & F.col("ok")).alias("object_cells"),
                count_where(~F.col("is_null") & ~shaped).alias("rejected_cells"),
                count_where(shaped & ~F.col("ok")).alias("malformed_cells"),
                F.coalesce(F.sum(F.when(shaped & F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("elements"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")
        )
    return union_by_name(parts)


def schema_drift_check(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each raw table's columns with those the staging jobs name.

    Only schemas are read; names compare case-insensitively.
    """
    rows = []
    for table, expected in EXPECTED_COLUMNS.items():
        present = {c.lower() for c in raw[table].columns}
        for col in sorted(set(expected) | present):
            if col in expected:
                state = "present" if col in present else "missing"
                rows.append((table, col, state, expected[col]))
            else:
                rows.append((table, col, "extra", False))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, state string, required boolean"
    )


def currency_code_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Currency cells that are not exactly three ASCII upper-case letters."""
    parts = [
        raw[table].select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("value")
        )
        for table, col in CURRENCY_COLUMNS
    ]
    cells = union_by_name(parts).where(
        F.col("value").isNotNull() & ~F.col("value").rlike(r"\A[A-Z]{3}\z")
    )
    return cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def event_time_clamp_report(events_raw: DataFrame) -> DataFrame:
    """Live events whose times were clamped or that end before they start."""
    lo, hi = F.to_timestamp(F.lit(CLAMP_LOW)), F.to_timestamp(F.lit(CLAMP_HIGH))
    start, end = parse_timestamp("starttime"), parse_timestamp("endtime")
    rows = events_raw.select("_id", start.alias("s"), end.alias("e"))

    def outside(c):
        return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    rows = rows.select(
        "_id",
        clamp_timestamp("s").alias("start_time"),
        clamp_timestamp("e").alias("end_time"),
        outside("s").alias("start_clamped"),
        outside("e").alias("end_clamped"),
    ).withColumn(
        "ends_before_start", F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False))
    )
    return rows.where(F.col("start_clamped") | F.col("end_clamped") | F.col("ends_before_start"))


def transaction_reasons(raw_txn: DataFrame) -> DataFrame:
    """Raw payment rows with the sorted reasons each fails validation."""
    tca, amt = F.col("transactioncreatedat"), F.col("amount_paid")
    # Reason labels, listed in ascending order.
    checks = [
        ("bad_amount", amt.isNotNull() & parse_amount(amt).isNull()),
        ("bad_time", tca.isNotNull() & parse_timestamp(tca).isNull()),
        ("no_entity", F.col("entityobjectid").isNull()),
        ("no_learner", F.col("learnerobjectid").isNull()),
        ("no_time", tca.isNull()),
        ("no_type", F.col("purchasetype").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return raw_txn.withColumn("reasons", reasons)


CURRENCY_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}" for t, c in CURRENCY_COLUMNS
)
CURRENCY_CODE_AUDIT_SQL = f"""
SELECT table_name, column_name, value, count(*) AS rows
FROM ({CURRENCY_CODE_AUDIT_SQL})
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[A-Z]{{3}}')
GROUP BY 1, 2, 3
"""
