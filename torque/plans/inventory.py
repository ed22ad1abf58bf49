"""Parts, stock and suppliers.

The parts catalogue is a fixed-size dimension. Facts (orders, stock
movements) are aggregated per part before they meet the catalogue, so each
join moves one row per part instead of one per order or movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import round_half_away, round_ratio, to_exact
from torque.functions.parsing import ascii_trim
from torque.operators.quantiles import nearest_rank


def part_category_revenue(orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Usage, part revenue and mean markup per part category, over orders of
    any status that name a catalogue part."""
    per_part = (
        orders.filter(F.col("peca_utilizada").isNotNull())
        .groupBy(F.col("peca_utilizada").alias("peca_id"))
        .agg(
            F.count(F.lit(1)).alias("uso"),
            F.sum(to_exact(F.col("valor_peca"))).alias("rev"),
        )
    )
    joined = per_part.join(parts.select("peca_id", "categoria", "margem_pct"), "peca_id")
    out = joined.groupBy("categoria").agg(
        F.sum("uso").alias("total_uso"),
        F.count(F.lit(1)).alias("pecas_distintas"),
        F.sum("rev").alias("rev"),
        F.sum(to_exact(F.col("margem_pct"))).alias("margin_sum"),
    )
    return out.select(
        "categoria",
        F.col("total_uso").cast("long"),
        "pecas_distintas",
        round_half_away(F.col("rev"), 2).alias("receita_pecas"),
        round_ratio(F.col("margin_sum"), F.col("pecas_distintas"), 2, num_places=10).alias(
            "margem_media"
        ),
    )


def stock_balance_by_part(stock: DataFrame, parts: DataFrame) -> DataFrame:
    """Net movement per part next to the catalogue's stated units on hand."""
    signed = F.col("quantidade_signed")
    moves = stock.groupBy("peca_id").agg(
        F.count(F.lit(1)).alias("movimentos"),
        F.coalesce(F.sum(F.when(signed > 0, signed)), F.lit(0)).cast("long").alias("entradas"),
        F.coalesce(F.sum(F.when(signed < 0, F.col("quantidade"))), F.lit(0))
        .cast("long")
        .alias("saidas"),
    )
    joined = moves.join(parts.select("peca_id", "estoque_atual"), "peca_id", "left")
    saldo = F.col("entradas") - F.col("saidas")
    return joined.select(
        "peca_id",
        "movimentos",
        "entradas",
        "saidas",
        saldo.alias("saldo"),
        "estoque_atual",
        (F.col("estoque_atual").cast("long") - saldo).alias("diferenca"),
    )


def monthly_stock_flow(stock: DataFrame, parts: DataFrame) -> DataFrame:
    """Units in and out per category and movement month, with the running
    balance of the category across months."""
    signed = F.col("quantidade_signed")
    per_part_month = (
        stock.filter(F.col("ano").isNotNull())
        .groupBy("peca_id", "ano", "mes")
        .agg(
            F.sum(F.when(signed > 0, signed)).alias("i"),
            F.sum(F.when(signed < 0, F.col("quantidade"))).alias("o"),
            F.sum(signed).alias("s"),
        )
    )
    joined = per_part_month.join(parts.select("peca_id", "categoria"), "peca_id", "left")
    monthly = joined.groupBy("categoria", "ano", "mes").agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("unidades_entrada"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("unidades_saida"),
        F.sum("s").cast("long").alias("saldo_mes"),
    )
    running = Window.partitionBy("categoria").orderBy("ano", "mes").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.withColumn("saldo_acumulado", F.sum("saldo_mes").over(running).cast("long"))


def supplier_inbound_volume(stock: DataFrame) -> DataFrame:
    """Incoming deliveries, units and distinct parts per supplier and year."""
    return (
        stock.filter(F.col("quantidade_signed") > 0)
        .groupBy("fornecedor", "ano")
        .agg(
            F.count(F.lit(1)).alias("entregas"),
            F.sum("quantidade").cast("long").alias("unidades"),
            F.count_distinct("peca_id").alias("pecas_distintas"),
        )
    )


def supplier_catalog_summary(parts: DataFrame) -> DataFrame:
    """Sellable parts, categories, markup and units on hand per supplier."""
    out = parts.groupBy("fornecedor").agg(
        F.count(F.lit(1)).alias("pecas"),
        F.count_distinct("categoria").alias("categorias"),
        F.sum(to_exact(F.col("margem_pct"))).alias("margin_sum"),
        F.min("margem_pct").alias("margem_min"),
        F.max("margem_pct").alias("margem_max"),
        F.sum(F.col("estoque_atual").cast("long")).alias("unidades_em_estoque"),
    )
    return out.select(
        "fornecedor",
        "pecas",
        "categorias",
        round_ratio(F.col("margin_sum"), F.col("pecas"), 2, num_places=10).alias("margem_media"),
        "margem_min",
        "margem_max",
        "unidades_em_estoque",
    )


def parts_margin_by_category(parts: DataFrame, raw_parts: DataFrame) -> DataFrame:
    """Markup per category (count, mean, nearest-rank median, max) and how many
    raw part ids of the category the price rules rejected."""
    stats = parts.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("pecas"),
        F.sum(to_exact(F.col("margem_pct"))).alias("margin_sum"),
        F.max("margem_pct").alias("margem_max"),
    )
    medians = nearest_rank(parts, ["categoria"], "margem_pct", {"margem_mediana": 0.5})
    rejected = (
        raw_parts.filter(F.col("peca_id").isNotNull())
        .select("peca_id", ascii_trim(F.col("categoria")).alias("categoria"))
        .join(parts.select("peca_id"), "peca_id", "left_anti")
        .groupBy("categoria")
        .agg(F.count_distinct("peca_id").alias("rejeitadas"))
    )
    cleaned = stats.join(
        medians.withColumnRenamed("categoria", "__c"),
        F.col("categoria").eqNullSafe(F.col("__c")),
    ).drop("__c")
    full = cleaned.join(
        rejected.withColumnRenamed("categoria", "__r"),
        F.col("categoria").eqNullSafe(F.col("__r")),
        "full_outer",
    )
    return full.select(
        F.coalesce(F.col("categoria"), F.col("__r")).alias("categoria"),
        F.coalesce(F.col("pecas"), F.lit(0)).cast("long").alias("pecas"),
        round_ratio(F.col("margin_sum"), F.col("pecas"), 2, num_places=10).alias("margem_media"),
        round_half_away(to_exact(F.col("margem_mediana")), 2).alias("margem_mediana"),
        "margem_max",
        F.coalesce(F.col("rejeitadas"), F.lit(0)).cast("long").alias("rejeitadas"),
    )


def part_reorder_alerts(stock: DataFrame, orders: DataFrame, parts: DataFrame, dias: int = 30) -> DataFrame:
    """Runs of days on which a part's net stock was below its use in the last ``dias`` days.

    Stock and recent use only change on days with a movement, a check-in or the
    end of a check-in's ``dias`` days, so each part is followed over these days
    alone. A run without an end is a part to reorder now.
    """
    dated = orders.select(F.col("data_entrada").alias("dia")).unionByName(stock.select(F.col("data").alias("dia")))
    first, last = dated.agg(F.min("dia")).scalar(), dated.agg(F.max("dia")).scalar()
    none = F.lit(0).cast("long")
    moves = stock.groupBy("peca_id", F.coalesce("data", first).alias("dia")).agg(
        F.sum("quantidade_signed").alias("stock"), none.alias("used")
    )
    uses = orders.filter(F.col("peca_utilizada").isNotNull()).groupBy(
        F.col("peca_utilizada").alias("peca_id"), "data_entrada"
    ).agg(F.count(F.lit(1)).alias("n"))
    recent = uses.select(
        "peca_id",
        F.inline(
            F.array(
                F.struct(F.col("data_entrada").alias("dia"), none.alias("stock"), F.col("n").alias("used")),
                F.struct(F.date_add("data_entrada", dias).alias("dia"), none.alias("stock"), (-F.col("n")).alias("used")),
            )
        ),
    )
    start = parts.select("peca_id", first.alias("dia"), none.alias("stock"), none.alias("used"))
    changes = (
        moves.unionByName(recent)
        .join(parts.select("peca_id"), "peca_id", "left_semi")
        .unionByName(start)
        .filter(F.col("dia") <= last)
        .groupBy("peca_id", "dia")
        .agg(F.sum("stock").alias("stock"), F.sum("used").alias("used"))
    )
    by_day = Window.partitionBy("peca_id").orderBy("dia")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        "peca_id", "dia", F.lead("dia").over(by_day).alias("next"),
        F.sum("stock").over(so_far).alias("saldo"), F.sum("used").over(so_far).alias("needed"),
    ).withColumn("short", F.col("saldo") < F.col("needed"))
    runs = levels.withColumn("run", F.count_if(~F.col("short")).over(so_far)).filter("short")
    alerts = runs.groupBy("peca_id", "run").agg(
        F.min("dia").alias("inicio"),
        F.when(F.count_if(F.col("next").isNull()) == 0, F.date_sub(F.max("next"), 1)).alias("fim"),
        F.min("saldo").cast("long").alias("saldo_minimo"),
        F.max(F.col("needed") - F.col("saldo")).cast("long").alias("falta_maxima"),
    )
    return alerts.join(parts.select("peca_id", "nome", "fornecedor"), "peca_id").select(
        "peca_id", "nome", "fornecedor", "inicio", "fim", "saldo_minimo", "falta_maxima"
    )
