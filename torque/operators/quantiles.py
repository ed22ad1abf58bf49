"""Exact nearest-rank quantiles per group.

For a sorted list of n values the p-quantile is the value at position
ceil(p * n), counting from 1. Instead of sorting every group's rows, values
are first reduced to a histogram of (group, value, count) with a partial
aggregation, so a group that holds a large share of the rows contributes
one row per distinct value. A running count over the histogram then finds
the first value whose cumulative count reaches each rank.

``nearest_rank`` runs that window over all of a group's distinct values,
which suits small domains (days in the shop, markups of a fixed catalogue).
``nearest_rank_bucketed`` first splits each group's values into ranges and
orders only the ranges that hold a wanted rank, for values with many
distinct values (prices in cents).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_position(p: float, n: Column) -> Column:
    """ceil(p * n) computed exactly on the decimal value of ``p``."""
    return F.ceil(F.lit(Decimal(str(p))) * n.cast("decimal(38,0)")).cast("long")


def nearest_rank(
    df: DataFrame,
    groups: Sequence[str],
    value: Column | str,
    probs: Mapping[str, float],
    count_name: str | None = None,
    min_name: str | None = None,
    max_name: str | None = None,
) -> DataFrame:
    """One row per group with a column per named probability.

    ``probs`` maps output names to p in (0, 1]. NULL values are ignored.
    The group's row count, smallest and largest value come from the same
    histogram when ``count_name``, ``min_name`` or ``max_name`` are given.
    """
    v = F.col(value) if isinstance(value, str) else value
    hist = (
        df.select(*groups, v.alias("__v"))
        .filter(F.col("__v").isNotNull())
        .groupBy(*groups, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    running = Window.partitionBy(*groups).orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    cum = hist.withColumn("__cum", F.sum("__c").over(running)).withColumn(
        "__n", F.sum("__c").over(whole)
    )
    aggs = [
        F.min(F.when(F.col("__cum") >= rank_position(p, F.col("__n")), F.col("__v"))).alias(name)
        for name, p in probs.items()
    ]
    if count_name:
        aggs.append(F.max("__n").alias(count_name))
    if min_name:
        aggs.append(F.min("__v").alias(min_name))
    if max_name:
        aggs.append(F.max("__v").alias(max_name))
    return cum.groupBy(*groups).agg(*aggs)


def nearest_rank_bucketed(
    df: DataFrame,
    groups: Sequence[str],
    value: Column | str,
    probs: Mapping[str, float],
    buckets: int = 64,
    weight: str | None = None,
) -> DataFrame:
    """Exact nearest-rank quantiles for values with many distinct values.

    Same result as :func:`nearest_rank`, but no task sorts more than about
    1 / ``buckets`` of a group's distinct values:

    1. values are reduced to a (group, value, count) histogram;
    2. approximate quantiles of each group's distinct values cut it into
       ``buckets`` ranges (a small table: groups x buckets boundaries);
    3. counts per range and a running count over ranges (``buckets`` rows
       per group) locate, for each probability, the range holding its rank
       and the rank left to find inside it;
    4. only the ranges that hold a wanted rank are ordered, value by value,
       to find the exact value.

    The approximate boundaries only decide how work is split; the answer is
    exact whatever they are. ``weight`` names a column with the number of rows
    that each row stands for, if ``df`` is a histogram already.
    """
    v = F.col(value) if isinstance(value, str) else value
    hist = (
        df.select(*groups, v.alias("__v"), (F.col(weight) if weight else F.lit(1)).alias("__w"))
        .filter(F.col("__v").isNotNull())
        .groupBy(*groups, "__v")
        .agg(F.sum("__w").alias("__c"))
    )
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*groups).agg(
        F.percentile_approx("__v", cuts, 4 * buckets).alias("__b")
    )
    keys = [F.col(f"h.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
    ranged = (
        hist.alias("h")
        .join(bounds.alias("b"), keys)
        .select(
            *[F.col(f"h.{g}").alias(g) for g in groups],
            "h.__v",
            "h.__c",
            F.size(F.filter(F.col("b.__b"), lambda x: x < F.col("h.__v"))).alias("__k"),
        )
    )
    per_range = ranged.groupBy(*groups, "__k").agg(F.sum("__c").alias("__rc"))
    running = Window.partitionBy(*groups).orderBy("__k").rowsBetween(Window.unboundedPreceding, 0)
    per_range = per_range.withColumn("__hi", F.sum("__rc").over(running)).withColumn(
        "__n", F.sum("__rc").over(Window.partitionBy(*groups))
    )
    wanted = F.array(
        *[
            F.struct(F.lit(name).alias("__name"), rank_position(p, F.col("__n")).alias("__r"))
            for name, p in probs.items()
        ]
    )
    targets = (
        per_range.select(*groups, "__k", (F.col("__hi") - F.col("__rc")).alias("__lo"), "__hi",
                         F.inline(wanted))
        .filter((F.col("__r") > F.col("__lo")) & (F.col("__r") <= F.col("__hi")))
        .select(*groups, "__k", "__name", (F.col("__r") - F.col("__lo")).alias("__rest"))
    )
    tkeys = [F.col(f"r.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
    chosen = ranged.alias("r").join(
        targets.alias("t"), [*tkeys, F.col("r.__k") == F.col("t.__k")]
    ).select(*[F.col(f"r.{g}").alias(g) for g in groups], "t.__name", "t.__rest", "r.__v", "r.__c")
    inside = Window.partitionBy(*groups, "__name").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, 0
    )
    found = (
        chosen.withColumn("__cum", F.sum("__c").over(inside))
        .groupBy(*groups, "__name")
        .agg(F.min(F.when(F.col("__cum") >= F.col("__rest"), F.col("__v"))).alias("__q"))
    )
    return found.groupBy(*groups).agg(
        *[F.max(F.when(F.col("__name") == name, F.col("__q"))).alias(name) for name in probs]
    )
