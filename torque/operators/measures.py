"""Shared order measures for reports and dashboard cards.

Every measure is an ordinary aggregate, so Spark computes it with a partial
aggregation before the shuffle and a final one after: a hot group (one
service, mechanic or customer with a large share of orders) is reduced on
the map side and never lands whole in one task.

Money is summed as exact decimals and averages are rounded from the exact
sum and count (see :mod:`torque.functions.exact`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.functions.exact import round_half_away, round_ratio, to_exact, to_money

# Names of the intermediate exact columns produced by ``order_sums``.
N = "__n"
TOTAL = "__total"
DAYS = "__days"


def order_sums(value: str = "valor_total", days: str | None = "dias_servico") -> list[Column]:
    """Aggregates: row count, exact sum of ``value`` and sum of ``days``."""
    out = [F.count(F.lit(1)).alias(N), F.sum(to_money(F.col(value))).alias(TOTAL)]
    if days:
        out.append(F.sum(F.col(days).cast("long")).alias(DAYS))
    return out


def count_col(name: str = "total_ordens") -> Column:
    return F.col(N).alias(name)


def money_col(name: str = "receita_total") -> Column:
    """The exact sum, rounded to cents."""
    return round_half_away(F.col(TOTAL), 2).alias(name)


def mean_money_col(name: str = "ticket_medio") -> Column:
    """Exact sum / count rounded to cents."""
    return round_ratio(F.col(TOTAL), F.col(N), 2, num_places=2).alias(name)


def mean_days_col(name: str = "media_dias") -> Column:
    """Mean days in the shop rounded to one decimal."""
    return round_ratio(F.col(DAYS), F.col(N), 1).alias(name)


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    *,
    count_name: str = "total_ordens",
    money_name: str = "receita_total",
    mean_name: str | None = "ticket_medio",
    days_name: str | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` and return count, revenue, mean ticket and days."""
    agg = df.groupBy(*keys).agg(*order_sums(days="dias_servico" if days_name else None))
    cols = [F.col(k) for k in keys] + [count_col(count_name), money_col(money_name)]
    if mean_name:
        cols.append(mean_money_col(mean_name))
    if days_name:
        cols.append(mean_days_col(days_name))
    return agg.select(*cols)


def exact_sum_rounded(c: Column, places: int = 2) -> Column:
    """Exact sum of a double column (as written), rounded half away from zero."""
    return round_half_away(F.sum(to_exact(c)), places)
