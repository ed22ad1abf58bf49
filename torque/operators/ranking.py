"""Sorting and top-k with a full, deterministic order.

Every ranking ends with the group key, so ties never make a result depend on
partitioning. ``orderBy(...).limit(k)`` is planned as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no shuffle of the whole input happens.
Per-group top-k uses ``row_number`` with a filter, which Spark turns into a
partial ``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_name: str
) -> DataFrame:
    """Rows numbered 1, 2, 3... within each group by ``order``; keep ``<= k``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
