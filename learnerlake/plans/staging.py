"""Staging: type each raw table by a declarative spec.

Each spec compiles to one projection over the raw scan; no job here
shuffles.  Rules: T timestamps (ISO text, UTC unless an offset is given), M
money as ``decimal(18,4)``, I integers (fraction dropped), B booleans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnerlake.functions.json import (
    COUNTRY_PRICE_ELEMENT,
    ITEM_ELEMENT,
    PAYMENT_METHOD_ELEMENT,
    json_item_count,
)
from learnerlake.operators.conform import JsonFlatten, TableSpec, find_column

RAW_TABLES = [
    "challenge",
    "challenge_participants",
    "live_events",
    "event_attendees",
    "folder",
    "folder_access",
    "raw_transaction",
]

TRANSACTION_SPEC = TableSpec(
    name="raw_transaction",
    parse={
        "transactioncreatedat": "T",
        "createdat": "T",
        "updatedat": "T",
        "originalamount": "M",
        "amount_paid": "M",
        "retrycount": "I",
        "isrenewalpayment": "B",
        "ischargeback": "B",
    },
)

CHALLENGE_SPEC = TableSpec(
    name="challenge",
    renames={
        "createdat": "created_date",
        "updatedat": "updated_date",
        "starttime": "start_time",
        "endtime": "end_time",
    },
    parse={
        "created_date": "T",
        "updated_date": "T",
        "start_time": "T",
        "end_time": "T",
        "amount": "M",
        "suggestedamount": "M",
        "minamount": "M",
        "durationindays": "I",
        "checkpointdurationindays": "I",
        "stepbystepunlocking": "B",
        "areallcheckpointsnotempty": "B",
        "enablecheckpointsubmissionafterdeadline": "B",
    },
)


def _count_items(df: DataFrame) -> DataFrame:
    # Counts every element whatever its completionStatus; NULL or malformed
    # lists count -1.
    items = find_column(df, "items")
    return df.withColumn("num_items_completed", json_item_count(F.col(items), ITEM_ELEMENT))


PARTICIPANTS_SPEC = TableSpec(
    name="challenge_participants",
    renames={
        "joineddate": "joined_date",
        "createdat": "created_date",
        "updatedat": "updated_date",
        "completeddate": "completed_date",
        "declaredwinnerdate": "declared_winner_date",
        "kickedoutdate": "kicked_out_date",
    },
    parse={
        "joined_date": "T",
        "created_date": "T",
        "updated_date": "T",
        "completed_date": "T",
        "declared_winner_date": "T",
        "kicked_out_date": "T",
        "completionpoint": "I",
        "totalpoints": "I",
    },
    required=[
        "joined_date",
        "created_date",
        "updated_date",
        "completed_date",
        "declared_winner_date",
        "kicked_out_date",
        "completionpoint",
        "totalpoints",
        "items",
    ],
    derive=_count_items,
)

# Columns every staged events table carries, backfilled as NULL text.
EVENT_COLUMNS = [
    "_id", "title", "description", "start_time", "end_time", "livelink",
    "recordinglink", "isactive", "status", "type", "communities", "access",
    "currency", "timezoneid", "iscapacityset", "maxquantityperpurchase",
    "pricetype", "suggestedamount", "minamount", "paymentmethod_values",
    "paymentmethod_labels", "paymentmethod_icons", "countryprice_countries",
    "countryprice_currencies", "countryprice_localiseflags",
    "communityobjectid", "createdat", "updatedat",
]

PAYMENT_METHOD_FIELDS = {
    "value": "paymentmethod_values",
    "label": "paymentmethod_labels",
    "icon": "paymentmethod_icons",
}
COUNTRY_PRICE_FIELDS = {
    "country": "countryprice_countries",
    "currency": "countryprice_currencies",
    "localiseBasePrice": "countryprice_localiseflags",
}

EVENTS_SPEC = TableSpec(
    name="events",
    renames={"starttime": "start_time", "endtime": "end_time"},
    parse={
        "start_time": "T",
        "end_time": "T",
        "isactive": "B",
        "suggestedamount": "M",
        "minamount": "M",
    },
    required=["start_time", "end_time"],
    clamp=["start_time", "end_time"],
    flatten=[
        JsonFlatten("paymentmethods", PAYMENT_METHOD_ELEMENT, PAYMENT_METHOD_FIELDS, drop_source=True),
        JsonFlatten("countrywiseprice", COUNTRY_PRICE_ELEMENT, COUNTRY_PRICE_FIELDS, drop_source=True),
    ],
    expected=EVENT_COLUMNS,
)

ATTENDEES_SPEC = TableSpec(
    name="event_attendees",
    parse={"amount": "I", "quantity": "I"},
    required=[],
)

FOLDER_SPEC = TableSpec(
    name="folder",
    flatten=[JsonFlatten("countrywiseprice", COUNTRY_PRICE_ELEMENT, COUNTRY_PRICE_FIELDS)],
)

FOLDER_ACCESS_SPEC = TableSpec(name="folder_access")

# Raw table -> (staging table name, spec).
STAGING_SPECS: dict[str, tuple[str, TableSpec]] = {
    "challenge": ("challenge", CHALLENGE_SPEC),
    "challenge_participants": ("challenge_participants", PARTICIPANTS_SPEC),
    "live_events": ("events", EVENTS_SPEC),
    "event_attendees": ("event_attendees", ATTENDEES_SPEC),
    "folder": ("folder", FOLDER_SPEC),
    "folder_access": ("folder_access", FOLDER_ACCESS_SPEC),
    "raw_transaction": ("raw_transaction", TRANSACTION_SPEC),
}


def stage_raw_transaction(raw: DataFrame) -> DataFrame:
    """Parse three timestamps, two amounts, one integer and two flags."""
    return TRANSACTION_SPEC.apply(raw)


def stage_challenge(raw: DataFrame) -> DataFrame:
    """Rename and parse four timestamps; parse prices, integers and flags."""
    return CHALLENGE_SPEC.apply(raw)


def stage_challenge_participants(raw: DataFrame) -> DataFrame:
    """Rename and parse six timestamps and points; count the items list."""
    return PARTICIPANTS_SPEC.apply(raw)


def stage_events(raw: DataFrame) -> DataFrame:
    """Parse and clamp times, flatten two JSON lists, guarantee the columns."""
    return EVENTS_SPEC.apply(raw)


def stage_event_attendees(raw: DataFrame) -> DataFrame:
    """Read amount and quantity as whole numbers where present."""
    return ATTENDEES_SPEC.apply(raw)


def stage_folder(raw: DataFrame) -> DataFrame:
    """Flatten the country price list into three text columns, keeping it."""
    return FOLDER_SPEC.apply(raw)


def stage_folder_access(raw: DataFrame) -> DataFrame:
    """Folder access records are staged unchanged."""
    return FOLDER_ACCESS_SPEC.apply(raw)


def _run_stage(spark, root: str, raw_name: str) -> DataFrame:
    from learnerlake.plans.tables import Tables
    from learnerlake.session import run_dir
    from learnerlake.sources.store import Store

    table, spec = STAGING_SPECS[raw_name]
    tables = Tables(spark, root)
    store = Store(spark, run_dir(spark, f"stage_{table}"))
    return store.overwrite_table(spec.apply(tables.raw(raw_name)), "staging", table)


def run_stage_raw_transaction(spark, root: str) -> DataFrame:
    """Stage raw payments into the staging table ``raw_transaction``."""
    return _run_stage(spark, root, "raw_transaction")


def run_stage_challenge(spark, root: str) -> DataFrame:
    """Stage the raw challenge catalogue into the staging table ``challenge``."""
    return _run_stage(spark, root, "challenge")


def run_stage_challenge_participants(spark, root: str) -> DataFrame:
    """Stage raw enrolments into the staging table ``challenge_participants``."""
    return _run_stage(spark, root, "challenge_participants")


def run_stage_events(spark, root: str) -> DataFrame:
    """Stage raw live events into the staging table ``events``."""
    return _run_stage(spark, root, "live_events")


def run_stage_event_attendees(spark, root: str) -> DataFrame:
    """Stage raw bookings into the staging table ``event_attendees``."""
    return _run_stage(spark, root, "event_attendees")


def run_stage_folder(spark, root: str) -> DataFrame:
    """Stage raw folders into the staging table ``folder``."""
    return _run_stage(spark, root, "folder")


def run_stage_folder_access(spark, root: str) -> DataFrame:
    """Copy raw folder access records into the staging table ``folder_access``."""
    return _run_stage(spark, root, "folder_access")


def _sql_staged(raw_table: str, columns: list[str]) -> str:
    from learnerlake.functions.sql_rules import staged_select

    _, spec = STAGING_SPECS[raw_table]
    return staged_select(raw_table, columns, dict(spec.parse), dict(spec.renames))


# The staged payments, challenges and enrolments as DuckDB SQL over the raw
# tables; the SQL statements of the jobs build on these.
STAGED_RAW_TRANSACTION_SQL = _sql_staged(
    "raw_transaction",
    [
        "_id", "transactiontype", "purchasetype", "entityobjectid", "communityobjectid",
        "learnerobjectid", "originalcurrency", "currency", "originalamount", "amount_paid",
        "status", "paymentprovider", "paymentmethod", "paymentbrand", "retrycount",
        "isrenewalpayment", "ischargeback", "transactioncreatedat", "createdat", "updatedat",
    ],
)
STAGED_CHALLENGE_SQL = _sql_staged(
    "challenge", ["_id", "title", "currency", "amount", "suggestedamount", "minamount", "updatedat"]
)
STAGED_PARTICIPANTS_SQL = _sql_staged(
    "challenge_participants",
    ["_id", "learnerobjectid", "programobjectid", "status", "joineddate", "completeddate", "kickedoutdate"],
)

STAGE_RAW_TRANSACTION_SQL = STAGED_RAW_TRANSACTION_SQL
