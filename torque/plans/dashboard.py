"""Dashboard: one filter set applied to eleven cards over cleaned orders.

The dashboard's notion of a completed order is lenient: a status whose
lower-case form starts with 'concl'. A status filter is applied on top of
completion, so choosing 'Cancelado' gives zero completed orders.

Period filters are plain comparisons on ``data_entrada`` and reach the
Parquet scan of processed orders as pushed filters. The four KPIs share one
global aggregate (one pass, no shuffle beyond the final merge of partial
results).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.functions.exact import (
    percent,
    round_decimal_ratio,
    round_half_away,
    round_ratio,
    to_exact,
    to_money,
)
from torque.functions.status import completed_prefix
from torque.operators.measures import exact_sum_rounded, summarise
from torque.operators.ranking import asc, desc, top_k


@dataclass(frozen=True)
class Filters:
    """Period (inclusive, on check-in), mechanic and status; each optional."""

    inicio: dt.date | str | None = None
    fim: dt.date | str | None = None
    mecanico: str | None = None
    status: str | None = None


def _date(v) -> Column:
    return F.lit(v).cast("date") if isinstance(v, str) else F.lit(v)


def filter_orders(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Cleaned orders kept by the period, mechanic and status filters."""
    f = filters or Filters()
    cond = F.lit(True)
    if f.inicio is not None:
        cond = cond & (F.col("data_entrada") >= _date(f.inicio))
    if f.fim is not None:
        cond = cond & (F.col("data_entrada") <= _date(f.fim))
    if f.mecanico is not None:
        cond = cond & (F.col("mecanico") == F.lit(f.mecanico))
    if f.status is not None:
        cond = cond & (F.col("status") == F.lit(f.status))
    return orders.filter(cond)


def _done() -> Column:
    return completed_prefix(F.col("status"))


def completed_selection(orders: DataFrame, filters: Filters | None) -> DataFrame:
    return filter_orders(orders, filters).filter(_done())


# -- KPIs ------------------------------------------------------------------

def _kpi_sums(orders: DataFrame, filters: Filters | None) -> DataFrame:
    done = _done()
    return filter_orders(orders, filters).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(done).alias("__done"),
        F.sum(F.when(done, to_money(F.col("valor_total")))).alias("__revenue"),
    )


def kpi_summary(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    """The four KPIs in one row from a single pass over the selection."""
    return kpis_from_sums(_kpi_sums(orders, filters))


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The four KPIs from the orders counted, those completed and their revenue."""
    return sums.select(
        F.col("__done").alias("ordens_concluidas"),
        percent(F.col("__done"), F.col("__rows")).alias("taxa_conclusao"),
        round_half_away(F.col("__revenue"), 2).alias("receita_concluida"),
        round_ratio(F.col("__revenue"), F.col("__done"), 2, num_places=2).alias("ticket_medio"),
    )


def live_kpis(current: DataFrame) -> DataFrame:
    """KPIs over one row per order (its current version): orders counted,
    completed, completion rate, completed revenue and mean ticket."""
    return _kpi_sums(current, None).select(
        F.col("__rows").alias("ordens"),
        F.col("__done").alias("ordens_concluidas"),
        percent(F.col("__done"), F.col("__rows")).alias("taxa_conclusao"),
        round_half_away(F.col("__revenue"), 2).alias("receita_concluida"),
        round_ratio(F.col("__revenue"), F.col("__done"), 2, num_places=2).alias("ticket_medio"),
    )


def kpi_completed_orders(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    return kpi_summary(orders, filters).select("ordens_concluidas")


def kpi_completion_rate(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    return kpi_summary(orders, filters).select("taxa_conclusao")


def kpi_completed_revenue(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    return kpi_summary(orders, filters).select("receita_concluida")


def kpi_average_ticket(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    return kpi_summary(orders, filters).select("ticket_medio")


# -- cards -----------------------------------------------------------------

def card_monthly_revenue(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    out = summarise(completed_selection(orders, filters), ["ano", "mes"])
    return out.orderBy(asc("ano"), asc("mes"))


def card_revenue_mix(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    zero = F.lit(0).cast("decimal(38,10)")
    out = (
        completed_selection(orders, filters)
        .groupBy("ano", "mes")
        .agg(
            round_half_away(F.sum(to_exact(F.col("valor_servico"))), 2).alias("receita_servicos"),
            round_half_away(
                F.sum(F.coalesce(to_exact(F.col("valor_peca")), zero)), 2
            ).alias("receita_pecas"),
        )
    )
    return out.orderBy(asc("ano"), asc("mes"))


def card_revenue_by_service(
    orders: DataFrame, filters: Filters | None = None, k: int = 20
) -> DataFrame:
    out = summarise(completed_selection(orders, filters), ["servico"])
    return top_k(out, [desc("receita_total"), asc("servico")], k)


def card_top_mechanics(orders: DataFrame, filters: Filters | None = None, k: int = 10) -> DataFrame:
    out = summarise(completed_selection(orders, filters), ["mecanico"])
    return top_k(out, [desc("receita_total"), asc("mecanico")], k)


def card_payment_methods(orders: DataFrame, filters: Filters | None = None) -> DataFrame:
    out = summarise(completed_selection(orders, filters), ["pagamento"], mean_name=None)
    return out.orderBy(desc("total_ordens"), asc("pagamento"))


def card_recurring_customers(
    orders: DataFrame, filters: Filters | None = None, k: int = 20
) -> DataFrame:
    out = (
        completed_selection(orders, filters)
        .groupBy("cliente_id")
        .agg(
            F.count(F.lit(1)).alias("total_visitas"),
            exact_sum_rounded(F.col("valor_total")).alias("gasto_total"),
            F.min("data_entrada").alias("primeira_visita"),
            F.max("data_entrada").alias("ultima_visita"),
        )
    )
    return top_k(out, [desc("total_visitas"), desc("gasto_total"), asc("cliente_id")], k)


def card_most_used_parts(orders: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    out = (
        completed_selection(orders, filters)
        .filter(F.col("peca_utilizada").isNotNull())
        .groupBy(F.col("peca_utilizada").alias("peca"))
        .agg(
            F.count(F.lit(1)).alias("total_uso"),
            exact_sum_rounded(F.col("valor_peca")).alias("receita_pecas"),
        )
    )
    return top_k(out, [desc("total_uso"), asc("peca")], k)


CARDS = {
    "kpi_completed_orders": kpi_completed_orders,
    "kpi_completion_rate": kpi_completion_rate,
    "kpi_completed_revenue": kpi_completed_revenue,
    "kpi_average_ticket": kpi_average_ticket,
    "card_monthly_revenue": card_monthly_revenue,
    "card_revenue_mix": card_revenue_mix,
    "card_revenue_by_service": card_revenue_by_service,
    "card_top_mechanics": card_top_mechanics,
    "card_payment_methods": card_payment_methods,
    "card_recurring_customers": card_recurring_customers,
    "card_most_used_parts": card_most_used_parts,
}


# -- period comparison -----------------------------------------------------

def period_comparison(
    orders: DataFrame,
    atual: tuple[dt.date | str | Column, dt.date | str | Column],
    anterior: tuple[dt.date | str | Column, dt.date | str | Column],
) -> DataFrame:
    """Completed count, revenue and mean ticket of two check-in periods, with
    absolute and percentage change. One pass over the orders."""
    done = _done()
    d = F.col("data_entrada")
    in_now = done & d.between(_date(atual[0]), _date(atual[1]))
    in_before = done & d.between(_date(anterior[0]), _date(anterior[1]))
    money = to_money(F.col("valor_total"))
    sums = orders.filter(done).agg(
        F.count_if(in_now).alias("n_now"),
        F.count_if(in_before).alias("n_before"),
        F.sum(F.when(in_now, money)).alias("s_now"),
        F.sum(F.when(in_before, money)).alias("s_before"),
    )
    zero = F.lit(0).cast("decimal(38,2)")

    def ticket(s: str, n: str) -> Column:
        return round_ratio(F.col(s), F.col(n), 2, num_places=2).cast("decimal(38,2)")

    rows = sums.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("ordens_concluidas").alias("metrica"),
                    F.col("n_now").cast("decimal(38,2)").alias("a"),
                    F.col("n_before").cast("decimal(38,2)").alias("b"),
                ),
                F.struct(
                    F.lit("receita_total").alias("metrica"),
                    F.coalesce(F.round(F.col("s_now"), 2), zero).alias("a"),
                    F.coalesce(F.round(F.col("s_before"), 2), zero).alias("b"),
                ),
                F.struct(
                    F.lit("ticket_medio").alias("metrica"),
                    ticket("s_now", "n_now").alias("a"),
                    ticket("s_before", "n_before").alias("b"),
                ),
            )
        )
    )
    change = F.col("a") - F.col("b")
    return rows.select(
        "metrica",
        F.col("a").cast("double").alias("valor_atual"),
        F.col("b").cast("double").alias("valor_anterior"),
        change.cast("double").alias("variacao"),
        round_decimal_ratio(change * F.lit(100), F.col("b"), 2).alias("variacao_pct"),
    )
