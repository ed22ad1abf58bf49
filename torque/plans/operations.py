"""Shop operations: open work, occupancy, mechanics, services and prices.

Everything here is a grouped aggregate over cleaned orders (partial before
the shuffle), a window over already-reduced rows (per month, per mechanic
and month, per distinct value), or a join of a small per-group table back to
orders. Calendar spans (days, months) bound every window that is not keyed
by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import (
    percent,
    round_decimal_ratio,
    round_half_away,
    round_ratio,
    to_exact,
    to_money,
)
from torque.functions.status import (
    CANCELLED,
    COMPLETED,
    IN_PROGRESS,
    OPEN_STATUSES,
    WAITING_PART,
    completed_exact,
)
from torque.operators.joins import spread_join
from torque.operators.measures import summarise
from torque.operators.quantiles import nearest_rank, nearest_rank_bucketed
from torque.operators.ranking import asc, desc, top_k_per_group
from torque.plans.customers import latest_check_in


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def open_orders_aging(orders: DataFrame, data_referencia: dt.date | Column) -> DataFrame:
    """Orders still open at ``data_referencia`` with days open and an age band."""
    ref = F.lit(data_referencia).cast("date")
    days = F.datediff(ref, F.col("data_entrada"))
    band = (
        F.when(days <= 7, "0-7")
        .when(days <= 30, "8-30")
        .when(days <= 90, "31-90")
        .otherwise(">90")
    )
    return orders.filter(
        F.col("status").isin(*OPEN_STATUSES) & (F.col("data_entrada") <= ref)
    ).select(
        "ordem_id", "mecanico", "servico", "status", "data_entrada",
        days.alias("dias_aberta"), band.alias("faixa"),
    )


AGE_BANDS = {"0-7": 0, "8-30": 8, "31-90": 31, ">90": 91}


def service_backlog_by_mechanic(orders: DataFrame) -> DataFrame:
    """Open orders per day, mechanic and age band, from the first check-in to the last.

    Orders in progress or waiting for a part stay open; all others but
    cancelled ones are open until the day before check-out. An order becomes a
    +1 on the day it enters a band and a -1 on the day it leaves it, and a
    running total over days gives the counts.
    """
    closed = F.when(~F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False)), F.col("data_saida"))
    changes = []
    for (band, first), after in zip(AGE_BANDS.items(), [*list(AGE_BANDS.values())[1:], None]):
        enters = F.date_add("data_entrada", first)
        leaves = F.least(closed, F.date_add("data_entrada", after)) if after else closed
        stays = F.coalesce(enters < closed, F.lit(True))
        for day, delta in ((enters, 1), (leaves, -1)):
            changes.append(F.struct(F.lit(band).alias("faixa"), F.when(stays, day).alias("dia"), F.lit(delta).alias("delta")))
    last = latest_check_in(orders)
    summed = (
        orders.filter(~F.coalesce(F.col("status") == CANCELLED, F.lit(False)))
        .select("mecanico", F.inline(F.array(*changes)))
        .filter(F.col("dia") <= last)
        .groupBy("mecanico", "faixa", "dia")
        .agg(F.sum("delta").alias("delta"))
    )
    by_day = Window.partitionBy("mecanico", "faixa").orderBy("dia")
    levels = summed.select(
        "mecanico", "faixa", "dia",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("ordens_abertas"),
        F.coalesce(F.date_sub(F.lead("dia").over(by_day), 1), last).alias("__until"),
    )
    return levels.filter("ordens_abertas > 0").select(
        F.explode(F.sequence("dia", "__until")).alias("dia"), "mecanico", "faixa", "ordens_abertas"
    )


def daily_shop_occupancy(orders: DataFrame) -> DataFrame:
    """Vehicles in the shop per day, overall and at most per mechanic.

    An order occupies the days from check-in up to, not including,
    check-out. Each order becomes a +1 on its check-in day and a -1 on its
    check-out day; summing these changes per mechanic and day, and then a
    running total per mechanic over days, gives the occupancy without
    expanding every order into all of its days.
    """
    active = orders.filter(~F.coalesce(F.col("status") == CANCELLED, F.lit(False)))
    changes = (
        active.select(
            "mecanico",
            F.inline(
                F.array(
                    F.struct(F.col("data_entrada").alias("dia"), F.lit(1).alias("delta")),
                    F.struct(F.col("data_saida").alias("dia"), F.lit(-1).alias("delta")),
                )
            ),
        )
        .groupBy("mecanico", "dia")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("mecanico").orderBy("dia")
    level = (
        changes.withColumn("level", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.lead("dia").over(w))
        .filter((F.col("level") > 0) & F.col("until").isNotNull())
    )
    per_mechanic_day = level.select(
        "mecanico",
        F.explode(F.sequence(F.col("dia"), F.date_sub(F.col("until"), 1))).alias("dia"),
        "level",
    )
    per_day = per_mechanic_day.groupBy("dia").agg(
        F.sum("level").alias("veiculos"), F.max("level").alias("max_por_mecanico")
    )
    bounds = active.agg(
        F.min("data_entrada").alias("lo"), F.date_sub(F.max("data_saida"), 1).alias("hi")
    )
    calendar = bounds.filter(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("dia")
    )
    return calendar.join(per_day, "dia", "left").select(
        "dia",
        F.coalesce("veiculos", F.lit(0)).cast("long").alias("veiculos"),
        F.coalesce("max_por_mecanico", F.lit(0)).cast("long").alias("max_por_mecanico"),
    )


def mechanic_service_matrix(orders: DataFrame) -> DataFrame:
    """Completed orders per mechanic and service, with the service's share of
    the mechanic's completed work."""
    cells = summarise(_completed(orders), ["mecanico", "servico"], mean_name=None, days_name="media_dias")
    per_mechanic = Window.partitionBy("mecanico")
    return cells.withColumn(
        "participacao_pct",
        percent(F.col("total_ordens"), F.sum("total_ordens").over(per_mechanic)),
    ).select(
        "mecanico", "servico", "total_ordens", "receita_total", "media_dias", "participacao_pct"
    )


def revenue_rollup_service_payment(orders: DataFrame) -> DataFrame:
    """Completed revenue by service and payment with all subtotals (a cube)."""
    measures = [
        F.count(F.lit(1)).alias("total_ordens"),
        F.sum(to_money(F.col("valor_total"))).alias("__total"),
    ]
    completed = _completed(orders)
    groups = completed.cube("servico", "pagamento").agg(F.grouping_id().alias("__g"), *measures)
    # Without completed orders a cube has no rows; the total comes from a global aggregate.
    total = completed.agg(*measures).select(
        F.lit(None).cast("string").alias("servico"), F.lit(None).cast("string").alias("pagamento"),
        F.lit(3).cast("long").alias("__g"), "total_ordens", F.coalesce("__total", F.lit(0)).alias("__total"),
    )
    out = groups.where("__g < 3").unionByName(total)
    level = (
        F.when(F.col("__g") == 0, "servico_pagamento")
        .when(F.col("__g") == 1, "servico")
        .when(F.col("__g") == 2, "pagamento")
        .otherwise("total")
    )
    return out.select(
        level.alias("nivel"),
        "servico",
        "pagamento",
        "total_ordens",
        round_half_away(F.col("__total"), 2).alias("receita_total"),
    )


def service_duration_stats(orders: DataFrame) -> DataFrame:
    """Exact min, median, 90th percentile and max of days and order value per
    service (nearest rank). Days have few distinct values and use one
    histogram; order values are refined inside range buckets."""
    done = _completed(orders)
    days = nearest_rank(
        done, ["servico"], "dias_servico", {"dias_mediana": 0.5, "dias_p90": 0.9},
        count_name="total_ordens", min_name="dias_min", max_name="dias_max",
    )
    values = nearest_rank_bucketed(
        done, ["servico"], "valor_total", {"valor_mediana": 0.5, "valor_p90": 0.9}
    ).withColumnRenamed("servico", "__s")
    return days.join(values, F.col("servico").eqNullSafe(F.col("__s"))).select(
        "servico", "total_ordens",
        F.col("dias_min").cast("int"), F.col("dias_mediana").cast("int"),
        F.col("dias_p90").cast("int"), F.col("dias_max").cast("int"),
        "valor_mediana", "valor_p90",
    )


def service_price_outliers(orders: DataFrame, limite: float = 5.0) -> DataFrame:
    """Orders whose service price is more than ``limite`` median absolute
    deviations from the service's median price. Both medians come from the
    service's distinct prices; orders only meet the finished limits."""
    price, median = to_exact(F.col("valor_servico")), to_exact(F.col("__m"))
    prices = orders.groupBy("servico", "valor_servico").agg(F.count(F.lit(1)).alias("__rows"))
    medians = nearest_rank_bucketed(prices, ["servico"], "valor_servico", {"__m": 0.5}, weight="__rows")
    away = spread_join(prices, medians, "servico", "valor_servico").withColumn("__dev", F.abs(price - median))
    limits = nearest_rank_bucketed(away, ["servico", "__m"], "__dev", {"__d": 0.5}, weight="__rows")
    scored = spread_join(
        orders.select("ordem_id", "servico", "valor_servico"), limits, "servico", "ordem_id"
    ).withColumn("__dev", F.abs(price - median))
    return scored.filter(
        (F.col("__d") > 0) & (F.col("__dev") > F.lit(str(limite)).cast("decimal(38,10)") * F.col("__d"))
    ).select(
        "ordem_id",
        "servico",
        "valor_servico",
        F.col("__m").alias("mediana_servico"),
        round_decimal_ratio(
            to_exact(F.col("valor_servico")) - to_exact(F.col("__m")), F.col("__d"), 2
        ).alias("desvio"),
    )


def mechanic_rank_by_month(orders: DataFrame, k: int = 3) -> DataFrame:
    """Each month's k mechanics with the most completed revenue, with their
    share of that month's completed revenue."""
    cells = _completed(orders).groupBy("ano", "mes", "mecanico").agg(
        F.count(F.lit(1)).alias("total_ordens"),
        F.sum(to_money(F.col("valor_total"))).alias("__total"),
    )
    month = Window.partitionBy("ano", "mes")
    shared = cells.withColumn("__month", F.sum("__total").over(month)).withColumn(
        "receita_total", round_half_away(F.col("__total"), 2)
    )
    ranked = top_k_per_group(
        shared, ["ano", "mes"], [desc("receita_total"), asc("mecanico")], k, "posicao"
    )
    return ranked.select(
        "ano", "mes", "posicao", "mecanico", "total_ordens", "receita_total",
        round_decimal_ratio(F.col("__total") * F.lit(100), F.col("__month"), 2).alias(
            "participacao_pct"
        ),
    )


def mechanic_monthly_performance(orders: DataFrame) -> DataFrame:
    """Per mechanic and check-in month: handled, completed, cancelled,
    completed revenue and mean days in the shop."""
    done = completed_exact(F.col("status"))
    out = orders.groupBy("mecanico", "ano", "mes").agg(
        F.count(F.lit(1)).alias("total_ordens"),
        F.count_if(done).alias("concluidas"),
        F.count_if(F.coalesce(F.col("status") == CANCELLED, F.lit(False))).alias("canceladas"),
        F.sum(F.when(done, to_money(F.col("valor_total")))).alias("__rev"),
        F.sum(F.col("dias_servico").cast("long")).alias("__days"),
    )
    return out.select(
        "mecanico", "ano", "mes", "total_ordens", "concluidas", "canceladas",
        F.coalesce(round_half_away(F.col("__rev"), 2), F.lit(0.0)).alias("receita_concluida"),
        round_ratio(F.col("__days"), F.col("total_ordens"), 1).alias("media_dias"),
    )


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Orders per check-in month, one column per standard status."""
    def n(label: str):
        return F.count_if(F.coalesce(F.col("status") == label, F.lit(False)))

    out = orders.groupBy("ano", "mes").agg(
        n(COMPLETED).alias("concluido"),
        n(IN_PROGRESS).alias("em_andamento"),
        n(WAITING_PART).alias("aguardando_peca"),
        n(CANCELLED).alias("cancelado"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.select(
        "ano", "mes", "concluido", "em_andamento", "aguardando_peca", "cancelado",
        (
            F.col("total") - F.col("concluido") - F.col("em_andamento")
            - F.col("aguardando_peca") - F.col("cancelado")
        ).alias("outros"),
        "total",
    )


def payment_mix_by_month(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per month and payment method, with the
    method's share of the month's completed orders."""
    cells = summarise(_completed(orders), ["ano", "mes", "pagamento"], mean_name=None)
    month = Window.partitionBy("ano", "mes")
    return cells.withColumn(
        "participacao_pct", percent(F.col("total_ordens"), F.sum("total_ordens").over(month))
    )
