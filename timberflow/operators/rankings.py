"""Top-k per group.

Groups here are bounded by the number of partner countries (or exporters),
so a window partitioned by the group keeps each partition small; the value
is pre-aggregated per (group, candidate) first, which shrinks a hot group to
one row per candidate before the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
