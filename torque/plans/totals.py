"""Daily totals behind the dashboard: every card for any filters without reading orders.

One table holds, for each check-in day, mechanic and status, the number of orders and
exact sums of their values, once as a whole and once split by each column that a card
groups by. All measures add up, so a card is a filter and a sum over the totals, and
orders that change only touch the totals of their days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.functions.exact import round_half_away, to_exact, to_money
from torque.functions.status import completed_prefix
from torque.operators.measures import N, TOTAL, count_col, mean_money_col, money_col
from torque.operators.ranking import asc, desc, top_k
from torque.plans.dashboard import Filters, filter_orders, kpis_from_sums

DAY = ("data_entrada", "mecanico", "status")
WHOLE = "dia"
SPLITS = ("servico", "pagamento", "cliente_id", "peca_utilizada")


def daily_totals(orders: DataFrame) -> DataFrame:
    """``data_entrada, mecanico, status, divisao, valor`` with ``ordens, total, servicos, pecas``.

    ``divisao`` names the column that ``valor`` comes from; ``dia`` marks the undivided
    totals. ``pecas`` is NULL where no order has a part price.
    """
    split = F.inline(
        F.array(
            F.struct(F.lit(WHOLE).alias("divisao"), F.lit(None).cast("string").alias("valor")),
            *[F.struct(F.lit(c).alias("divisao"), F.col(c).alias("valor")) for c in SPLITS],
        )
    )
    return orders.select(*DAY, "valor_total", "valor_servico", "valor_peca", split).groupBy(*DAY, "divisao", "valor").agg(
        F.count("*").alias("ordens"),
        F.sum(to_money(F.col("valor_total"))).alias("total"),
        F.sum(to_exact(F.col("valor_servico"))).alias("servicos"),
        F.sum(to_exact(F.col("valor_peca"))).alias("pecas"),
    )


def renew_days(totals: DataFrame, orders: DataFrame, days: DataFrame) -> DataFrame:
    """``totals`` with those of ``days`` (``data_entrada``) made anew from ``orders``."""
    days = days.select("data_entrada").distinct()
    fresh = daily_totals(orders.join(days, "data_entrada", "left_semi"))
    return totals.join(days, "data_entrada", "left_anti").unionByName(fresh)


def _sum(measure: str, only: Column | None = None) -> Column:
    return F.sum(F.col(measure) if only is None else F.when(only, F.col(measure)))


def _completed(totals: DataFrame, filters: Filters | None, split: str = WHOLE) -> DataFrame:
    return filter_orders(totals.where(F.col("divisao") == split), filters).where(completed_prefix(F.col("status")))


def _grouped(completed: DataFrame, *keys: Column) -> DataFrame:
    return completed.groupBy(*keys).agg(_sum("ordens").alias(N), _sum("total").alias(TOTAL))


def _kpi(name: str):
    def card(totals: DataFrame, filters: Filters | None = None) -> DataFrame:
        done, none = completed_prefix(F.col("status")), F.lit(0).cast("long")
        sums = filter_orders(totals.where(F.col("divisao") == WHOLE), filters).agg(
            F.coalesce(_sum("ordens"), none).alias("__rows"), F.coalesce(_sum("ordens", done), none).alias("__done"),
            _sum("total", done).alias("__revenue"),
        )
        return kpis_from_sums(sums).select(name)

    return card


def card_monthly_revenue(totals: DataFrame, filters: Filters | None = None) -> DataFrame:
    out = _grouped(_completed(totals, filters), F.year("data_entrada").alias("ano"), F.month("data_entrada").alias("mes"))
    return out.select("ano", "mes", count_col(), money_col(), mean_money_col()).orderBy(asc("ano"), asc("mes"))


def card_revenue_mix(totals: DataFrame, filters: Filters | None = None) -> DataFrame:
    by_month = _completed(totals, filters).groupBy(F.year("data_entrada").alias("ano"), F.month("data_entrada").alias("mes"))
    return by_month.agg(
        round_half_away(_sum("servicos"), 2).alias("receita_servicos"),
        F.coalesce(round_half_away(_sum("pecas"), 2), F.lit(0.0)).alias("receita_pecas"),
    ).orderBy(asc("ano"), asc("mes"))


def card_revenue_by_service(totals: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    out = _grouped(_completed(totals, filters, "servico"), F.col("valor").alias("servico"))
    return top_k(out.select("servico", count_col(), money_col(), mean_money_col()), [desc("receita_total"), asc("servico")], k)


def card_top_mechanics(totals: DataFrame, filters: Filters | None = None, k: int = 10) -> DataFrame:
    out = _grouped(_completed(totals, filters), F.col("mecanico"))
    return top_k(out.select("mecanico", count_col(), money_col(), mean_money_col()), [desc("receita_total"), asc("mecanico")], k)


def card_payment_methods(totals: DataFrame, filters: Filters | None = None) -> DataFrame:
    out = _grouped(_completed(totals, filters, "pagamento"), F.col("valor").alias("pagamento"))
    return out.select("pagamento", count_col(), money_col()).orderBy(desc("total_ordens"), asc("pagamento"))


def card_recurring_customers(totals: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    out = _completed(totals, filters, "cliente_id").groupBy(F.col("valor").alias("cliente_id")).agg(
        _sum("ordens").alias("total_visitas"), round_half_away(_sum("total"), 2).alias("gasto_total"),
        F.min("data_entrada").alias("primeira_visita"), F.max("data_entrada").alias("ultima_visita"),
    )
    return top_k(out, [desc("total_visitas"), desc("gasto_total"), asc("cliente_id")], k)


def card_most_used_parts(totals: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    named = _completed(totals, filters, "peca_utilizada").where("valor is not null")
    out = named.groupBy(F.col("valor").alias("peca")).agg(
        _sum("ordens").alias("total_uso"), round_half_away(_sum("pecas"), 2).alias("receita_pecas")
    )
    return top_k(out, [desc("total_uso"), asc("peca")], k)


CARDS = {
    "kpi_completed_orders": _kpi("ordens_concluidas"),
    "kpi_completion_rate": _kpi("taxa_conclusao"),
    "kpi_completed_revenue": _kpi("receita_concluida"),
    "kpi_average_ticket": _kpi("ticket_medio"),
    "card_monthly_revenue": card_monthly_revenue,
    "card_revenue_mix": card_revenue_mix,
    "card_revenue_by_service": card_revenue_by_service,
    "card_top_mechanics": card_top_mechanics,
    "card_payment_methods": card_payment_methods,
    "card_recurring_customers": card_recurring_customers,
    "card_most_used_parts": card_most_used_parts,
}


def by_day(totals: DataFrame) -> DataFrame:
    """The undivided totals with money rounded to cents."""
    money = {"receita_servicos": "servicos", "receita_pecas": "pecas", "receita_total": "total"}
    rounded = [F.coalesce(round_half_away(F.col(c), 2), F.lit(0.0)).alias(name) for name, c in money.items()]
    return totals.where(F.col("divisao") == WHOLE).select(*DAY, F.col("ordens").alias("total_ordens"), *rounded)
