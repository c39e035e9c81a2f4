"""Lookups, polymorphic lookups, group totals and set operations.

No join here forces a strategy.  Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-checks the real size at run time); otherwise it sort-merge joins, and
AQE's skew-join splitting handles a hot key such as the flagship product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left outer enrichment: ``columns`` maps output names to dim columns.

    Orphans get NULLs; duplicate dimension keys multiply rows.
    """
    d = dim.select(F.col(pk).alias("__pk"), *[F.col(src).alias(out) for out, src in columns.items()])
    return fact.join(d, fact[fk] == d["__pk"], "left").drop("__pk")


def typed_lookup(
    fact: DataFrame,
    type_col: str,
    fk: str,
    dims: Mapping[str, DataFrame],
    key: str = "_id",
) -> DataFrame:
    """Polymorphic foreign key: each row joins the dimension its type names.

    ``dims`` maps a type value to a dimension with ``key`` and the same
    output columns.  The dimensions are tagged and unioned so one join on
    (type, id) serves all of them; fact rows of other types are dropped.
    """
    tagged = None
    for type_value, dim in dims.items():
        t = dim.withColumn("__type", F.lit(type_value)).withColumnRenamed(key, "__key")
        tagged = t if tagged is None else tagged.unionByName(t)
    facts = fact.where(F.col(type_col).isin(list(dims)))
    cond = (facts[type_col] == tagged["__type"]) & (facts[fk] == tagged["__key"])
    return facts.join(tagged, cond, "left").drop("__type", "__key")


def attach_group_totals(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], source: DataFrame | None = None
) -> DataFrame:
    """Aggregate per key and join the totals back; NULL keys get NULL totals.

    The totals are those of ``source``, by default ``df`` itself.  A narrower
    table that gives the same totals saves planning a wide ``df`` twice.

    The totals are pre-aggregated (map-side partial aggregation) to one row
    per key before the join, so even a key holding a third of all rows adds
    only one row to the shuffle of the small side; the big side's hot
    partition is split by AQE's skew-join handling.
    """
    totals = df if source is None else source
    totals = totals.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else totals
    totals = totals.groupBy(*keys).agg(*aggs)
    return df.join(totals, list(keys), "left")


def matching_rows(
    fact: DataFrame, dim: DataFrame, fk: str, pk: str, where: Column | None = None
) -> DataFrame:
    """Inner join to the dimension rows passing ``where``; keeps dim columns."""
    d = dim.where(where) if where is not None else dim
    return fact.join(d, fact[fk] == d[pk], "inner")


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=allow_missing)
    return out


def share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Each row's ``value`` as a percentage of the sum over all rows.

    Apply only after aggregation: the grand total is an unpartitioned
    window, which runs in one task over the (few) aggregated rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    pct = F.try_divide(F.col(value).cast("double"), total.cast("double")) * F.lit(100.0)
    return df.withColumn(out, F.when(total != 0, pct))
