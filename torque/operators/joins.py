"""Joins of many rows to a small table where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PORTIONS = 32


def spread_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", portions: int = PORTIONS
) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``key``; NULL is a key too.

    The rows of a key are dealt over up to ``portions`` tasks by a hash of
    ``spread_by``, and each of these tasks gets its own copy of the key's row.
    """
    copies = table.withColumnRenamed(key, "__key").withColumn(
        "__copy", F.explode(F.sequence(F.lit(0), F.lit(portions - 1)))
    )
    portion = F.pmod(F.xxhash64(spread_by), F.lit(portions)).cast("int")
    same = F.col(key).eqNullSafe(F.col("__key")) & (portion == F.col("__copy"))
    return rows.join(copies, same, how).drop("__key", "__copy")
