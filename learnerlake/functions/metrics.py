"""Predicate and metric expressions used by the reports and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnerlake.functions._cols import as_col


def amount_predicates(col: Column | str) -> tuple[Column, Column, Column]:
    """(paid, free, unpaid): ``> 0``, ``= 0`` and ``= 0 OR IS NULL``.

    A negative amount (a refund) is none of the three.
    """
    c = as_col(col)
    return c > 0, c == 0, (c == 0) | c.isNull()


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Label of the first rule whose condition is true, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def flag_equals(col: Column | str, value) -> Column:
    """Equality flag that is false, never NULL, on NULL input."""
    return as_col(col).eqNullSafe(F.lit(value))


def safe_percent(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num / den * 100`` in doubles, NULL on a zero divisor, optionally rounded.

    Division, scaling and rounding happen in that order, so 23 of 160 gives
    14.37.
    """
    pct = F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)
    return F.round(pct, digits) if digits is not None else pct


def count_where(pred: Column) -> Column:
    """Count of rows where ``pred`` is true; a NULL predicate adds nothing."""
    return F.count(F.when(pred, F.lit(1)))


def percent_where(pred: Column, digits: int = 2) -> Column:
    """Share of the group's rows meeting ``pred``, as a rounded percentage."""
    return safe_percent(count_where(pred), F.count(F.lit(1)), digits)


def distinct_values(col: Column | str) -> Column:
    """Sorted distinct non-NULL values; ``[]`` for a group with none."""
    return F.sort_array(F.collect_set(as_col(col)))
