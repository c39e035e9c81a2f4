"""Keep one version per key, chosen by an ordering, with a version count.

The choice is made by an aggregate, ``min`` over a struct that starts with
the ordering keys, rather than by a window.  An aggregate combines map-side
before the shuffle, so a key with very many versions never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Direction of an ordering key: descending or ascending, NULLs last in both.
DESC = "desc"
ASC = "asc"


def _rank_fields(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    """Struct fields whose ascending order is the requested order.

    Descending numeric and time keys are negated; descending text keys are
    not supported.  A leading NULL flag puts NULLs last.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"__n{i}"))
        if direction == ASC:
            fields.append(c.alias(f"__k{i}"))
            continue
        dtype = types[name]
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            fields.append((-F.unix_micros(c.cast("timestamp"))).alias(f"__k{i}"))
        elif isinstance(dtype, T.DateType):
            fields.append((-F.unix_date(c)).alias(f"__k{i}"))
        elif isinstance(dtype, (T.NumericType,)):
            fields.append((-c).alias(f"__k{i}"))
        else:
            raise TypeError(f"descending order on {dtype} is not supported: {name}")
    return fields


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    versions_col: str | None = "versions",
    weight_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order``, plus a count.

    ``order`` lists (column, 'desc' | 'asc'); NULLs sort last for both.
    Rows tied on every ordering key are broken by the remaining columns, so
    the result is deterministic.  ``versions_col`` counts the rows of each
    key, or sums ``weight_col`` when rows already carry counts.
    """
    payload_cols = [c for c in df.columns if c not in keys and c != weight_col]
    ranked = F.struct(
        *_rank_fields(df, order),
        F.struct(*[F.col(c) for c in payload_cols]).alias("__row"),
    )
    aggs = [F.min(ranked).alias("__best")]
    if versions_col:
        count = F.sum(weight_col) if weight_col else F.count(F.lit(1))
        aggs.append(count.cast("bigint").alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("__best.__row")[c].alias(c) for c in payload_cols]
    if versions_col:
        cols.append(F.col(versions_col))
    return out.select(*cols)
