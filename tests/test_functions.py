"""Parse rules, JSON helpers and percentages on hand-made edge cases,
with ANSI mode both on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from learnerlake.functions.json import (
    ITEM_ELEMENT,
    flatten_json_list,
    json_item_count,
    json_shape,
)
from learnerlake.functions.metrics import safe_percent
from learnerlake.functions.parse import (
    clamp_timestamp,
    days_between,
    parse_amount,
    parse_bool,
    parse_int,
    parse_timestamp,
)
from pyspark.sql import types as T


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_timestamp(spark, ansi):
    cases = {
        "2024-03-01T10:00:00.000Z": dt.datetime(2024, 3, 1, 10, 0),
        "2024-03-01T23:30:00-02:00": dt.datetime(2024, 3, 2, 1, 30),
        "2024-03-01T10:00:00+05:30": dt.datetime(2024, 3, 1, 4, 30),
        "2024-03-01 10:00:00": dt.datetime(2024, 3, 1, 10, 0),
        " 2024-03-23T06:54:44.234Z ": dt.datetime(2024, 3, 23, 6, 54, 44, 234000),
        "2024": dt.datetime(2024, 1, 1),
        "2024-03": dt.datetime(2024, 3, 1),
        "2024-03-01": dt.datetime(2024, 3, 1),
        "2024-02-30": None,
        "03/01/2024": None,
        "1709287200": None,
        "10:00:00": None,
        "2024-03-01 10:00:00 America/New_York": None,
        "": None,
        None: None,
    }
    got = one_col(spark, list(cases), parse_timestamp)
    assert got == list(cases.values())


def test_clamp_keeps_null(spark, ansi):
    vals = ["+020245-01-01T00:00:00.000Z", "2100-01-01 00:00:01", "0202-05-01T00:00:00Z", "2024-02-30", "2024-05-01"]
    got = one_col(spark, vals, lambda c: clamp_timestamp(parse_timestamp(c)))
    assert got == [
        dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 1), dt.datetime(1900, 1, 1), None, dt.datetime(2024, 5, 1)
    ]


def test_parse_amount(spark, ansi):
    cases = {
        "19.99": Decimal("19.9900"), "20": Decimal("20.0000"), "19.990000": Decimal("19.9900"),
        "2.999e+01": Decimal("29.9900"), " 5 ": Decimal("5.0000"), "12.34565": Decimal("12.3457"),
        "-5": Decimal("-5.0000"), "1e3": Decimal("1000.0000"),
        "1,250.00": None, "$5.00": None, "n/a": None, "NaN": None, "inf": None, "free": None,
        "100000000000000": None, "": None,
    }
    assert one_col(spark, list(cases), parse_amount) == list(cases.values())


def test_parse_int(spark, ansi):
    cases = {
        "12": 12, "12.0": 12, "12.7": 12, "12.": 12, "-12.7": -12, ".5": 0, " 7 ": 7, "+3": 3,
        "1e3": None, "1.2.3": None, "3000000000": None, "abc": None, "": None,
    }
    assert one_col(spark, list(cases), parse_int) == list(cases.values())


def test_parse_bool(spark, ansi):
    cases = {
        "true": True, "TRUE": True, " t ": True, "yes": True, "Y": True, "1": True,
        "no": False, "f": False, "0": False, "N": False,
        "2": None, "1.0": None, "on": None, "maybe": None, "": None,
    }
    assert one_col(spark, list(cases), parse_bool) == list(cases.values())


def test_days_between_counts_dates(spark):
    df = spark.createDataFrame([("2024-01-01 23:59:00", "2024-01-02 00:01:00")], "a string, b string")
    assert df.select(days_between(parse_timestamp("a"), parse_timestamp("b"))).first()[0] == 1


def test_safe_percent_order_of_rounding(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(safe_percent(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [14.37, 33.33, None]


ELEMENT = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.BooleanType())])
JSON_CASES = [
    ('[{"a":"x","b":true},{"a":"y","b":false}]', 2, "x,y"),
    ('{"a":"x","b":true}', 1, "x"),
    ('[{"a":"x"},{"b":true}]', 2, "x"),
    ('[{"a":"x","b":"no"},{"a":"y","b":true}]', 2, "x,y"),
    ("[{'a':'x'}]", 1, "x"),
    ('[{"A":"x"}]', 1, ""),
    (' [{"a":"x"}]', 1, ""),
    ('[\n{"a":"x"}\n]', 1, ""),
    ("[]", 0, ""),
    ("[oops]", -1, ""),
    ("{oops}", -1, ""),
    ("[1,2]", -1, ""),
    (None, -1, ""),
]


def test_json_count_and_flatten(spark, ansi):
    df = spark.createDataFrame([(c,) for c, _, _ in JSON_CASES], "j string")
    counted = [r[0] for r in df.select(json_item_count(F.col("j"), ELEMENT)).collect()]
    assert counted == [n for _, n, _ in JSON_CASES]
    plan = df.select(json_item_count(F.col("j"), ELEMENT))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1  # each cell is parsed once
    flat = flatten_json_list(df, "j", ELEMENT, {"a": "a_values", "b": "b_values"})
    assert [r.a_values for r in flat.collect()] == [f for _, _, f in JSON_CASES]
    assert flat.first().b_values == "true,false"


def test_json_shape(spark):
    got = one_col(spark, ['[{"a":1}]', '{"a":1}', ' [1]', '{"a":\n1}', None], json_shape)
    assert got == ["array", "object", None, None, None]


def test_item_count_keeps_wrong_typed_fields(spark):
    # A text index is the wrong type for the integer field; the element still counts.
    got = one_col(spark, ['[{"itemObjectId":"a","index":"3"},{"index":2}]'], lambda c: json_item_count(c, ITEM_ELEMENT))
    assert got == [2]


def test_filter_sort_and_calendar(spark):
    from learnerlake.functions.parse import calendar_parts
    from learnerlake.operators.conform import filter_equals, sort_rows

    df = spark.createDataFrame([("b", "Success"), (None, "success"), ("a", None)], "k string, s string")
    assert [r.k for r in filter_equals(df, "s", "Success").collect()] == ["b"]
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == [None, "a", "b"]
    ts = spark.createDataFrame([("2024-03-01T23:30:00-02:00",)], "t string").select(parse_timestamp("t").alias("t"))
    assert tuple(ts.select(*calendar_parts("t")).first()) == (2024, 3)
