"""The staging parse rules written as DuckDB SQL expressions.

They restate rules T, M, I and B for SQL engines other than Spark, so a
job's result can be checked against an independent SQL statement of it.
Timestamps come out as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from learnerlake.functions.parse import DECIMAL_PATTERN, FALSE_WORDS, INTEGER_PATTERN, TRUE_WORDS

# ISO date or date-time with a four-digit year (the SQL engine's range).
SQL_TIMESTAMP_PATTERN = (
    r"\s*\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\s*"
)
SQL_OFFSET_PATTERN = r".*(Z|[+-]\d{2}:\d{2})\s*"


def _full(pattern: str) -> str:
    return pattern.lstrip("^").rstrip("$")


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def sql_timestamp(c: str) -> str:
    s = sql_strip(c)
    return (
        f"(CASE WHEN regexp_full_match({c}, '{SQL_TIMESTAMP_PATTERN}') THEN CASE "
        f"WHEN regexp_full_match({c}, '{SQL_OFFSET_PATTERN}') "
        f"THEN TRY_CAST({s} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE TRY_CAST(CASE WHEN length({s}) = 4 THEN {s} || '-01-01' "
        f"WHEN length({s}) = 7 THEN {s} || '-01' ELSE {s} END AS TIMESTAMP) END END)"
    )


def sql_money(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_full(DECIMAL_PATTERN)}') "
        f"THEN TRY_CAST({sql_strip(c)} AS DECIMAL(18,4)) END)"
    )


def sql_int(c: str) -> str:
    sign = f"regexp_extract({c}, '^\\s*([+-]?)', 1)"
    digits = f"regexp_extract({c}, '^\\s*[+-]?(\\d*)', 1)"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_full(INTEGER_PATTERN)}') "
        f"THEN TRY_CAST({sign} || '0' || {digits} AS INTEGER) END)"
    )


def sql_bool(c: str) -> str:
    word = f"lower({sql_strip(c)})"
    yes = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    no = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return f"(CASE WHEN {word} IN ({yes}) THEN true WHEN {word} IN ({no}) THEN false END)"


SQL_RULES = {"T": sql_timestamp, "M": sql_money, "I": sql_int, "B": sql_bool}


def staged_select(table: str, columns: list[str], rules: dict[str, str], renames: dict[str, str] | None = None) -> str:
    """``SELECT`` of a raw table with the parsed columns typed by rule."""
    renames = renames or {}
    parts = []
    for c in columns:
        out = renames.get(c, c)
        rule = rules.get(out) or rules.get(c)
        parts.append(f"{SQL_RULES[rule](c)} AS {out}" if rule else c)
    return f"SELECT {', '.join(parts)} FROM {table}"
