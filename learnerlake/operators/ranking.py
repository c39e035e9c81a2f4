"""Top-k per group with ties kept.

``rank() <= k`` over a window lets Spark insert a partial group limit
before the shuffle, so each group sends at most about k rows per map task
to the task that ranks it, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``k``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
