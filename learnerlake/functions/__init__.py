"""Column expressions: tolerant parsers, JSON helpers and metric helpers."""

from learnerlake.functions.parse import (
    clamp_timestamp,
    date_label,
    days_between,
    parse_amount,
    parse_bool,
    parse_int,
    parse_timestamp,
)
from learnerlake.functions.json import (
    flatten_json_list,
    json_item_count,
    json_shape,
    parse_json_array,
    parse_json_list,
    pluck,
)
from learnerlake.functions.metrics import (
    amount_predicates,
    classify,
    distinct_values,
    flag_equals,
    percent_where,
    safe_percent,
)

__all__ = [
    "amount_predicates",
    "clamp_timestamp",
    "classify",
    "date_label",
    "days_between",
    "distinct_values",
    "flag_equals",
    "flatten_json_list",
    "json_item_count",
    "json_shape",
    "parse_amount",
    "parse_bool",
    "parse_int",
    "parse_json_array",
    "parse_json_list",
    "parse_timestamp",
    "percent_where",
    "pluck",
    "safe_percent",
]
