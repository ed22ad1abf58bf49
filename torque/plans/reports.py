"""The six batch reports over cleaned tables.

Reports count an order as completed only when its status is exactly
'Concluído'. Each is a filter, a partial/final aggregation and a sort; the
two joined reports aggregate first and join the (much smaller) per-key
totals to the dimension afterwards, and they rank only after the join so a
key missing from the dimension never takes a place in the top k.

Join strategy is left to Spark: with adaptive execution on, a dimension is
broadcast only when its measured size is under the broadcast threshold,
otherwise the join is a sort-merge join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.functions.status import completed_exact
from torque.operators.measures import (
    count_col,
    exact_sum_rounded,
    mean_money_col,
    money_col,
    order_sums,
    summarise,
)
from torque.operators.ranking import asc, desc, top_k

# Result folder of each report.
REPORT_FOLDERS = {
    "revenue_by_service": "receita_por_servico",
    "monthly_revenue": "receita_mensal",
    "top_mechanics": "top_mecanicos",
    "recurring_customers": "clientes_recorrentes",
    "most_used_parts": "pecas_mais_utilizadas",
    "payment_methods": "formas_pagamento",
}


def completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def revenue_by_service(orders: DataFrame) -> DataFrame:
    """Orders, revenue, mean ticket and mean days per service, best first."""
    out = summarise(completed(orders), ["servico"], days_name="media_dias")
    return out.orderBy(desc("receita_total"), asc("servico"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per check-in year and month."""
    out = summarise(completed(orders), ["ano", "mes"])
    return out.orderBy(asc("ano"), asc("mes"))


def top_mechanics(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k mechanics with the most completed revenue."""
    out = summarise(completed(orders), ["mecanico"], days_name="media_dias")
    return top_k(out, [desc("receita_total"), asc("mecanico")], k)


def recurring_customers(orders: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The k known customers with the most completed visits, with details."""
    per_customer = (
        completed(orders)
        .groupBy("cliente_id")
        .agg(
            *order_sums(days=None),
            F.min("data_entrada").alias("primeira_visita"),
            F.max("data_entrada").alias("ultima_visita"),
        )
        .select(
            "cliente_id",
            count_col("total_visitas"),
            money_col("gasto_total"),
            mean_money_col("ticket_medio"),
            "primeira_visita",
            "ultima_visita",
        )
    )
    details = customers.select(
        "cliente_id", "nome", "cidade", "estado", "marca_veiculo", "modelo_veiculo"
    )
    joined = per_customer.join(details, "cliente_id", "inner")
    ranked = top_k(joined, [desc("total_visitas"), asc("cliente_id")], k)
    return ranked.select(
        "cliente_id", "total_visitas", "gasto_total", "ticket_medio",
        "primeira_visita", "ultima_visita", "nome", "cidade", "estado",
        "marca_veiculo", "modelo_veiculo",
    )


def most_used_parts(orders: DataFrame, parts: DataFrame, k: int = 20) -> DataFrame:
    """The k catalogue parts named on the most orders of any status."""
    usage = (
        orders.filter(F.col("peca_utilizada").isNotNull())
        .groupBy("peca_utilizada")
        .agg(
            F.count(F.lit(1)).alias("total_uso"),
            exact_sum_rounded(F.col("valor_peca")).alias("receita_pecas"),
        )
    )
    catalogue = parts.select(
        "peca_id", "nome", "categoria", "preco_custo", "preco_venda", "margem_pct"
    )
    joined = usage.join(catalogue, usage["peca_utilizada"] == catalogue["peca_id"], "inner")
    return top_k(joined, [desc("total_uso"), asc("peca_utilizada")], k)


def payment_methods(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per payment method, most used first."""
    out = summarise(completed(orders), ["pagamento"])
    return out.orderBy(desc("total_ordens"), asc("pagamento"))
