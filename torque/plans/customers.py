"""Customer analytics: duplicates, retention, churn, revisits and affinity.

Customers are keyed by ``cliente_id`` exactly as stored. Orders are always
reduced to per-customer (or per customer-and-day/month) rows before any join
or window, so a fleet account that holds a large share of all orders costs
one row per customer (or per calendar day or month) downstream, never its
raw order count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import percent, round_decimal_ratio, round_half_away, round_ratio, to_money
from torque.functions.status import completed_exact
from torque.operators.joins import spread_join
from torque.operators.ranking import asc, desc, top_k_per_group


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def _taxpayer_key() -> Column:
    """The digits of ``cpf`` if there are exactly 11, else NULL."""
    digits = F.regexp_replace(F.col("cpf"), "[^0-9]", "")
    return F.when(F.length(digits) == 11, digits)


def shared_taxpayer_customers(customers: DataFrame) -> DataFrame:
    """Taxpayer numbers (digits only, exactly 11) held by two or more ids."""
    keyed = customers.select(_taxpayer_key().alias("cpf_digitos"), "cliente_id", "nome").filter(
        F.col("cpf_digitos").isNotNull()
    )
    return (
        keyed.groupBy("cpf_digitos")
        .agg(
            F.count_distinct("cliente_id").alias("total_ids"),
            F.array_sort(F.collect_set("cliente_id")).alias("ids"),
            F.array_sort(F.collect_set("nome")).alias("nomes"),
        )
        .filter(F.col("total_ids") >= 2)
    )


def _month_index(ano: str = "ano", mes: str = "mes"):
    return F.col(ano) * 12 + F.col(mes) - 1


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers whose first completed visit fell in a month, how many
    had a completed visit in each later month."""
    active = _completed(orders).select("cliente_id", _month_index().alias("m")).distinct()
    w = Window.partitionBy("cliente_id")
    with_cohort = active.withColumn("c", F.min("m").over(w))
    counts = with_cohort.groupBy("c", (F.col("m") - F.col("c")).alias("meses_depois")).agg(
        F.count(F.lit(1)).alias("clientes_ativos")
    )
    size = Window.partitionBy("c")
    return counts.select(
        (F.floor(F.col("c") / 12)).cast("int").alias("coorte_ano"),
        (F.pmod(F.col("c"), F.lit(12)) + 1).cast("int").alias("coorte_mes"),
        F.col("meses_depois").cast("int").alias("meses_depois"),
        F.max(F.when(F.col("meses_depois") == 0, F.col("clientes_ativos"))).over(size).alias(
            "clientes_coorte"
        ),
        "clientes_ativos",
    ).withColumn("retencao_pct", percent(F.col("clientes_ativos"), F.col("clientes_coorte")))


def latest_check_in(orders: DataFrame) -> Column:
    """The latest check-in date among the orders, as a subquery of the plan that uses it."""
    return orders.agg(F.max("data_entrada")).scalar()


def customer_churn_flags(
    orders: DataFrame, customers: DataFrame, dias_limite: int = 180, reference: dt.date | None = None
) -> DataFrame:
    """Known customers with a completed visit, flagged when their last visit is
    more than ``dias_limite`` days before the latest check-in in the data."""
    ref = reference if reference is not None else latest_check_in(orders)
    per_customer = _completed(orders).groupBy("cliente_id").agg(
        F.max("data_entrada").alias("ultima_visita"), F.count(F.lit(1)).alias("total_visitas")
    )
    days = F.datediff(F.lit(ref).cast("date"), F.col("ultima_visita"))
    return per_customer.join(customers.select("cliente_id", "nome"), "cliente_id").select(
        "cliente_id",
        "nome",
        "ultima_visita",
        days.alias("dias_sem_visita"),
        "total_visitas",
        (days > dias_limite).alias("em_risco"),
    )


def revisit_intervals(orders: DataFrame) -> DataFrame:
    """Days between consecutive completed visit days, summarised per customer."""
    days = _completed(orders).select("cliente_id", "data_entrada").distinct()
    w = Window.partitionBy("cliente_id").orderBy("data_entrada")
    gaps = days.withColumn(
        "gap", F.datediff(F.col("data_entrada"), F.lag("data_entrada").over(w))
    )
    out = gaps.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("dias_visita"),
        F.sum("gap").alias("__sum"),
        F.count("gap").alias("__n"),
        F.min("gap").alias("intervalo_min"),
        F.max("gap").alias("intervalo_max"),
    )
    return out.filter(F.col("dias_visita") >= 2).select(
        "cliente_id",
        "dias_visita",
        round_ratio(F.col("__sum"), F.col("__n"), 1).alias("intervalo_medio"),
        F.col("intervalo_min").cast("int"),
        F.col("intervalo_max").cast("int"),
    )


def _spend(orders: DataFrame) -> DataFrame:
    """Completed visits and exact spend per customer id."""
    return _completed(orders).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("total_visitas"),
        F.sum(to_money(F.col("valor_total"))).alias("__spend"),
        F.min("data_entrada").alias("primeira_visita"),
        F.max("data_entrada").alias("ultima_visita"),
    )


def top_customers_by_state(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Each state's k known customers with the highest completed spend."""
    joined = _spend(orders).join(customers.select("cliente_id", "nome", "estado"), "cliente_id")
    ranked = top_k_per_group(
        joined.withColumn("gasto_total", round_half_away(F.col("__spend"), 2)),
        ["estado"],
        [desc("gasto_total"), asc("cliente_id")],
        k,
        "posicao",
    )
    return ranked.select(
        "estado", "posicao", "cliente_id", "nome", "gasto_total", "total_visitas"
    )


def customer_lifetime_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every known customer's completed-visit history in one row."""
    joined = customers.select("cliente_id", "nome", "estado", "marca_veiculo").join(
        _spend(orders), "cliente_id", "left"
    )
    return joined.select(
        "cliente_id",
        "nome",
        "estado",
        "marca_veiculo",
        F.coalesce(F.col("total_visitas"), F.lit(0).cast("long")).alias("total_visitas"),
        F.coalesce(round_half_away(F.col("__spend"), 2), F.lit(0.0)).alias("gasto_total"),
        "primeira_visita",
        "ultima_visita",
        F.datediff(F.col("ultima_visita"), F.col("primeira_visita")).alias("dias_como_cliente"),
    )


def revenue_by_state_and_make(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue and volume per customer state and vehicle make.

    Orders are reduced to one row per customer before the join, so the join
    moves customers, not orders.
    """
    per_customer = _spend(orders).select("cliente_id", "total_visitas", "__spend")
    joined = per_customer.join(
        customers.select("cliente_id", "estado", "marca_veiculo"), "cliente_id"
    )
    out = joined.groupBy("estado", "marca_veiculo").agg(
        F.sum("total_visitas").alias("total_ordens"),
        F.count(F.lit(1)).alias("clientes"),
        F.sum("__spend").alias("__total"),
    )
    return out.select(
        "estado",
        "marca_veiculo",
        F.col("total_ordens").cast("long"),
        "clientes",
        round_half_away(F.col("__total"), 2).alias("receita_total"),
        round_ratio(F.col("__total"), F.col("total_ordens"), 2, num_places=2).alias("ticket_medio"),
    )


def service_pair_affinity(orders: DataFrame, suporte_min: float = 0.01) -> DataFrame:
    """Ordered pairs of services bought by the same customers, with support,
    confidence and lift, for pairs with support at least ``suporte_min``.

    A pair's support never exceeds either service's support, so only
    services that are frequent on their own can form a frequent pair. There
    are at most ``m / suporte_min`` of them, where ``m`` is the mean number of
    different services per customer.
    """
    baskets = (
        _completed(orders)
        .filter(F.col("servico").isNotNull())
        .select("cliente_id", "servico")
        .distinct()
    )
    n = baskets.agg(F.count_distinct("cliente_id").cast("double")).scalar()
    item_counts = baskets.groupBy("servico").agg(F.count(F.lit(1)).alias("clientes"))
    frequent = item_counts.filter(F.col("clientes") / n >= F.lit(suporte_min))
    kept = baskets.join(frequent.select("servico"), "servico", "left_semi")
    a = kept.select("cliente_id", F.col("servico").alias("servico_a"))
    b = kept.select("cliente_id", F.col("servico").alias("servico_b"))
    pairs = (
        a.join(b, "cliente_id")
        .filter(F.col("servico_a") != F.col("servico_b"))
        .groupBy("servico_a", "servico_b")
        .agg(F.count(F.lit(1)).alias("clientes_ab"))
    )
    ca = frequent.select(F.col("servico").alias("servico_a"), F.col("clientes").alias("__ca"))
    cb = frequent.select(F.col("servico").alias("servico_b"), F.col("clientes").alias("__cb"))
    support = F.col("clientes_ab") / n
    confidence = F.col("clientes_ab") / F.col("__ca")
    return (
        pairs.join(ca, "servico_a")
        .join(cb, "servico_b")
        .filter(support >= F.lit(suporte_min))
        .select(
            "servico_a",
            "servico_b",
            "clientes_ab",
            support.alias("suporte"),
            confidence.alias("confianca"),
            (confidence / (F.col("__cb") / n)).alias("lift"),
        )
    )


def customer_vehicle_age_mix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and revenue of known customers per five-year band of
    the vehicle's model year, with the vehicle's mean age at check-in."""
    per_customer = _completed(orders).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("ordens"),
        F.sum(to_money(F.col("valor_total"))).alias("__spend"),
        F.sum("ano").alias("__years"),
    )
    joined = per_customer.join(customers.select("cliente_id", "ano_veiculo"), "cliente_id")
    bands = joined.groupBy((F.col("ano_veiculo") - F.col("ano_veiculo") % 5).alias("__from")).agg(
        F.sum("ordens").alias("total_ordens"),
        F.count(F.lit(1)).alias("clientes"),
        F.sum("__spend").alias("__total"),
        F.sum(F.col("__years") - F.col("ordens") * F.col("ano_veiculo")).alias("__ages"),
    )
    everything = F.sum("__total").over(Window.partitionBy())  # one row per band
    return bands.select(
        F.concat_ws("-", "__from", F.col("__from") + 4).alias("faixa_ano"),
        "total_ordens",
        "clientes",
        round_half_away(F.col("__total"), 2).alias("receita_total"),
        round_ratio(F.col("__total"), F.col("total_ordens"), 2, num_places=2).alias("ticket_medio"),
        round_decimal_ratio(F.col("__total") * F.lit(100), everything, 2).alias("participacao_pct"),
        round_ratio(F.col("__ages"), F.col("total_ordens"), 1).alias("idade_media"),
    )


def merge_duplicate_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One record per person: customers with the same valid taxpayer number are one.

    The first id survives; each contact column comes from the first id that
    has it. Completed visits and spend are those of all the person's ids.
    """
    person = F.coalesce(_taxpayer_key(), F.concat(F.lit("id "), F.col("cliente_id")))
    spent = _spend(orders).select("cliente_id", "total_visitas", "__spend")
    contact = ["nome", "telefone", "email", "cidade", "estado"]
    merged = customers.join(spent, "cliente_id", "left").groupBy(person.alias("__person")).agg(
        F.min("cliente_id").alias("cliente_id"),
        F.array_sort(F.collect_set("cliente_id")).alias("ids"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("cliente_id"))).alias(c) for c in contact],
        F.array_sort(F.collect_set("placa")).alias("placas"),
        F.coalesce(F.sum("total_visitas"), F.lit(0)).alias("total_visitas"),
        F.coalesce(round_half_away(F.sum("__spend"), 2), F.lit(0.0)).alias("gasto_total"),
    )
    return merged.drop("__person")


def with_surviving_customers(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """``orders`` with the ids in ``merged`` replaced by the surviving one."""
    replaced = merged.select(F.explode("ids").alias("__old"), F.col("cliente_id").alias("__new")).where("__old <> __new")
    joined = spread_join(
        orders, replaced.withColumnRenamed("__old", "cliente_id"), "cliente_id", "ordem_id", "left"
    )
    return joined.withColumn("cliente_id", F.coalesce("__new", "cliente_id")).select(orders.columns)


def customer_return_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of customers of each vehicle make who aren't back after so many days (Kaplan-Meier).

    Each day with a completed visit starts a wait, which ends at the customer's next such
    day or is still open at the latest check-in. Waits are counted by length first, so
    the running product has at most one row per make and day of the calendar.
    """
    last = orders.agg(F.max("data_entrada").alias("fim"))
    visits = orders.where(completed_exact(F.col("status"))).select("cliente_id", "data_entrada").distinct()
    later = F.lead("data_entrada").over(Window.partitionBy("cliente_id").orderBy("data_entrada"))
    waits = visits.withColumn("volta", later).crossJoin(last).select(
        "cliente_id", F.datediff(F.coalesce("volta", "fim"), "data_entrada").alias("dias"), F.col("volta").isNotNull().alias("voltou")
    )
    per_customer = waits.groupBy("cliente_id", "dias").agg(F.count("*").alias("n"), F.count_if("voltou").alias("voltas"))
    by_length = per_customer.join(customers.select("cliente_id", "marca_veiculo"), "cliente_id").groupBy(
        "marca_veiculo", "dias"
    ).agg(F.sum("n").alias("n"), F.sum("voltas").alias("retornos"))
    of_make = Window.partitionBy("marca_veiculo")
    longer = of_make.orderBy(F.desc("dias")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = of_make.orderBy("dias").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_length.withColumn("em_espera", F.sum("n").over(longer)).where("retornos > 0")
        .withColumn("sem_retorno", F.product(1 - F.col("retornos") / F.col("em_espera")).over(so_far))
        .select("marca_veiculo", "dias", "retornos", "em_espera", "sem_retorno")
    )


def usual_service_paths(orders: DataFrame, suporte_min: float = 0.2) -> DataFrame:
    """Orders of services that at least ``suporte_min`` of all customers go through on ever later days.

    Each customer is one sequence of visits, at most one per day of the calendar, mined
    by Spark's PrefixSpan. Services of one visit have no order, so only paths with one
    service per step count.
    """
    completed = orders.where(completed_exact(F.col("status")))
    served = completed.where("servico is not null").select("cliente_id", "data_entrada", "servico").distinct()
    visits = served.groupBy("cliente_id", "data_entrada").agg(F.collect_list("servico").alias("servicos"))
    histories = visits.groupBy("cliente_id").agg(
        F.array_sort(F.collect_list(F.struct("data_entrada", "servicos"))).getField("servicos").alias("sequence")
    )
    # Slightly below the wanted share, which is then compared exactly.
    miner = PrefixSpan(minSupport=max(suporte_min - 1e-9, 0.0), maxPatternLength=10_000)
    found = miner.findFrequentSequentialPatterns(histories)
    steps = found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda step: F.size(step) == 1))
    share = F.col("freq") / F.col("todos")
    return (
        steps.crossJoin(histories.agg(F.count("*").alias("todos")))
        .select(F.flatten("sequence").alias("servicos"), F.col("freq").alias("clientes"), share.alias("suporte"))
        .where(F.col("suporte") >= suporte_min)
    )
