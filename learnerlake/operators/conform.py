"""Schema conformance: renames, typed parsing, backfills and projections.

Column presence is checked case-insensitively, the same way Spark resolves
names, so a header spelled ``isActive`` is still parsed as ``isactive``.
Each step is one projection, so a whole staging spec collapses into a single
``Project`` over the scan: staging never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnerlake.functions.json import flatten_json_list
from learnerlake.functions.parse import (
    clamp_timestamp,
    parse_amount,
    parse_bool,
    parse_int,
    parse_timestamp,
)

# Parse rules by their one-letter code: T timestamps, M money, I integers,
# B booleans.
RULES: dict[str, Callable[[Column], Column]] = {
    "T": parse_timestamp,
    "M": parse_amount,
    "I": parse_int,
    "B": parse_bool,
}


class MissingColumnError(ValueError):
    """A column a staging step requires is absent from the input."""


def find_column(df: DataFrame, name: str) -> str | None:
    """Actual name of ``name`` in ``df``, compared case-insensitively."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def has_column(df: DataFrame, name: str) -> bool:
    return find_column(df, name) is not None


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Bulk rename; an absent source column is a no-op."""
    present = {}
    for old, new in renames.items():
        actual = find_column(df, old)
        if actual is not None:
            present[actual] = new
    return df.withColumnsRenamed(present) if present else df


def coerce_columns(
    df: DataFrame,
    rules: Mapping[str, str],
    required: bool | Iterable[str] = True,
) -> DataFrame:
    """Parse listed columns in place with rules T, M, I or B.

    ``required`` is True (every listed column must exist), False (absent
    columns are skipped) or a collection of the names that must exist.
    Unlisted columns pass through untouched.
    """
    must = set(rules) if required is True else set() if required is False else set(required)
    out: dict[str, Column] = {}
    for name, rule in rules.items():
        actual = find_column(df, name)
        if actual is None:
            if name in must:
                raise MissingColumnError(f"column {name!r} is required but missing")
            continue
        out[actual] = RULES[rule](F.col(actual))
    return df.withColumns(out) if out else df


def ensure_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append each missing column as NULL text; never drops or reorders."""
    missing = [n for n in names if not has_column(df, n)]
    if not missing:
        return df
    return df.withColumns({n: F.lit(None).cast(T.StringType()) for n in missing})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    actual = [a for a in (find_column(df, n) for n in names) if a is not None]
    return df.drop(*actual) if actual else df


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Ordered select with aliases: ``{output name: source column}``."""
    return df.select(
        [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()]
    )


@dataclass(frozen=True)
class JsonFlatten:
    """Flatten one JSON list column into comma-joined text columns."""

    source: str
    element: T.StructType
    fields: Mapping[str, str]
    drop_source: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Declarative staging recipe for one raw table.

    Steps run in this order: rename, parse, clamp, flatten JSON lists,
    backfill expected columns.  ``required`` lists the parsed columns whose
    absence fails the job; other parsed columns are optional.
    """

    name: str
    renames: Mapping[str, str] = field(default_factory=dict)
    parse: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] | None = None
    clamp: Sequence[str] = ()
    flatten: Sequence[JsonFlatten] = ()
    expected: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None

    def apply(self, raw: DataFrame) -> DataFrame:
        df = rename_columns(raw, self.renames)
        required = set(self.parse) if self.required is None else set(self.required)
        for name in required:
            if not has_column(df, name):
                raise MissingColumnError(
                    f"{self.name}: column {name!r} is required but missing"
                )
        df = coerce_columns(df, self.parse, required=required)
        if self.clamp:
            df = df.withColumns({c: clamp_timestamp(F.col(c)) for c in self.clamp})
        for spec in self.flatten:
            df = _flatten(df, spec)
        if self.derive is not None:
            df = self.derive(df)
        return ensure_columns(df, self.expected)


def _flatten(df: DataFrame, spec: JsonFlatten) -> DataFrame:
    source = find_column(df, spec.source)
    if source is None:
        return df
    flat = flatten_json_list(df, source, spec.element, spec.fields)
    if not spec.drop_source:
        return flat
    # Put the flattened columns where the dropped source column stood.
    order: list[str] = []
    for c in df.columns:
        order.extend(spec.fields.values() if c == source else [c])
    order.extend(c for c in flat.columns if c not in order and c != source)
    return flat.select(*order)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive equality filter; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending order on ``keys`` with NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
