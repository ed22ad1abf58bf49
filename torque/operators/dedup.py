"""Deterministic key deduplication.

Exports repeat keys: exact copies and copies that differ in some columns.
The cleaners keep, per key, the first row when the other columns are
compared in file order, ascending, NULLs last. That survivor does not depend
on file order or partitioning.

``row_number() = 1`` over the key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key: a hot key that holds a large share of the rows costs one
row per task in the exchange, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    Column names in ``order`` and ``tie_breakers`` sort ascending with NULLs
    last; a Column must already be a sort order (``.desc()``, ...).
    ``tie_breakers`` settle rows that are equal on ``order`` but still differ
    (for instance '7.0' and '7' casting to the same integer), so the result
    is fully deterministic. Rows whose key is NULL are grouped like any key;
    callers drop them when the key is required.
    """
    sort = [
        F.col(c).asc_nulls_last() if isinstance(c, str) else c
        for c in (*order, *tie_breakers)
    ]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")
