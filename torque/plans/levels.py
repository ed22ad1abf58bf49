"""Months in which a mechanic's or a service's share of the work moved to a lasting new level.

Shares of a month's orders are compared, not counts, so season and growth of the whole
shop cancel out. Orders are counted by month first; a series then has one value per
month of the calendar and is cut into runs exactly, by dynamic programming.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.functions.parsing import ascii_trim

SHORTEST_RUN = 3
_SHIFTS = "dimensao string, nome string, ano int, mes int, nivel_antes double, nivel_depois double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST_RUN) -> tuple[int, ...]:
    """Where new runs start, so that squared deviations from the runs' means plus a fee per cut are smallest.

    The fee is ``4 * ln(n)`` times half the mean squared step between neighbours, so
    restless series need larger shifts. Ties go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return ()
    fee = 4 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    close = 1e-9 * (squares[-1] + fee) + 1e-18
    best: list[tuple[float, tuple[int, ...]] | None] = [None] * (n + 1)
    for end in range(shortest, n + 1):
        choices = [(squares[end] - sums[end] ** 2 / end, ())]
        for start in range(shortest, end - shortest + 1):
            cost, cuts = best[start]
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            choices.append((cost + spread + fee, (*cuts, start)))
        least = min(cost for cost, _ in choices)
        best[end] = min((c for c in choices if c[0] <= least + close), key=lambda c: (len(c[1]), c[1]))
    return best[n][1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["ano", "mes"], ignore_index=True)
    shares = series["parte"].to_numpy()
    cuts = best_cuts(shares)
    levels = [float(run.mean()) for run in np.split(shares, cuts)]
    found = series.loc[list(cuts), ["dimensao", "nome", "ano", "mes"]]
    return found.assign(nivel_antes=levels[:-1], nivel_depois=levels[1:])


def workload_level_shifts(orders: DataFrame) -> DataFrame:
    """One row per lasting shift, with the mean share of a month's orders in percent before and after it.

    Names lose outer spaces; orders without a name count towards the month only.
    """
    names = F.array(*[F.struct(F.lit(c).alias("dimensao"), ascii_trim(F.col(c)).alias("nome")) for c in ("mecanico", "servico")])
    counts = orders.select("ano", "mes", F.inline(names)).where("nome is not null").groupBy("dimensao", "nome", "ano", "mes").count()
    by_month = orders.groupBy("ano", "mes").agg(F.count("*").alias("ordens"))
    months = by_month.agg(F.collect_list(F.struct("ano", "mes", "ordens")).alias("months"))
    every = counts.select("dimensao", "nome").distinct().crossJoin(months).select("dimensao", "nome", F.inline("months"))
    share = 100 * F.coalesce("count", F.lit(0)) / F.col("ordens")
    series = every.join(counts, ["dimensao", "nome", "ano", "mes"], "left").select("dimensao", "nome", "ano", "mes", share.alias("parte"))
    return series.groupBy("dimensao", "nome").applyInPandas(_shifts, _SHIFTS)
