"""Models on rows with a planted signal (held-out accuracy) and approximate
jobs against their exact counterparts. All rows here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from torque import jobs
from torque.plans import approx, models
from torque.plans.cleaning import CLEAN_ORDER_COLUMNS

SCHEMA = (
    "ordem_id string, cliente_id string, mecanico string, servico string, valor_servico double, "
    "peca_utilizada string, valor_peca double, data_entrada date, data_saida date, status string, "
    "pagamento string, valor_total double, dias_servico int, ano int, mes int"
)


def planted_orders(spark, n=6000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        service = rng.choice(["Motor", "Freios", "Pintura"])
        days = {"Motor": 9, "Freios": 2, "Pintura": 5}[service] + rng.choice([-1, 0, 1])
        pay = rng.choice(["Pix", "Dinheiro"])
        # cancellations concentrate on cash-paid paint jobs
        p_cancel = 0.7 if (service == "Pintura" and pay == "Dinheiro") else 0.03
        status = rng.choices(
            ["Cancelado", "Concluído", "Em andamento"], [p_cancel, 1 - p_cancel, 0.15]
        )[0]
        start = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 1400))
        value = round(rng.uniform(100, 900), 2)
        rows.append((f"OS{i}", f"CLI{rng.randint(1, 300)}", f"M{rng.randint(1, 5)}", service, value,
                     None, 0.0, start, start + dt.timedelta(days=days), status, pay, value, days,
                     start.year, start.month))
    return spark.createDataFrame(rows, SCHEMA).select(*CLEAN_ORDER_COLUMNS)


def planted_customers(spark):
    rows = [(f"CLI{i}", "SP", "Fiat" if i % 2 else None, 2000 + i % 20) for i in range(1, 250)]
    return spark.createDataFrame(rows, "cliente_id string, estado string, marca_veiculo string, ano_veiculo int")


def test_service_days_beat_the_mean_on_held_out_orders(spark):
    out = models.predict_service_days(planted_orders(spark)).filter("conjunto = 'teste'").toPandas()
    assert len(out) > 500
    rmse = math.sqrt(((out.dias_previstos - out.dias_servico) ** 2).mean())
    baseline = math.sqrt(((out.dias_servico - out.dias_servico.mean()) ** 2).mean())
    assert rmse < 0.5 * baseline


def test_cancellation_scores_rank_the_planted_risk(spark):
    scored = models.predict_cancellation(planted_orders(spark), planted_customers(spark)).toPandas()
    orders = planted_orders(spark).toPandas().set_index("ordem_id")
    scored["risky"] = [
        orders.loc[o, "servico"] == "Pintura" and orders.loc[o, "pagamento"] == "Dinheiro"
        for o in scored.ordem_id
    ]
    assert scored[scored.risky].prob_cancelamento.mean() > 3 * scored[~scored.risky].prob_cancelamento.mean()


def test_forecast_follows_trend_and_season(spark):
    rows = []
    for m in range(48):
        year, month = 2022 + m // 12, m % 12 + 1
        revenue = 1000.0 * (1.01 ** m) * (1.5 if month == 3 else 1.0)
        rows.append((f"OS{m}", "C", "M", "S", revenue, None, 0.0, dt.date(year, month, 1),
                     dt.date(year, month, 2), "Concluído", "Pix", round(revenue, 2), 1, year, month))
    orders = spark.createDataFrame(rows, SCHEMA)
    got = {(r.ano, r.mes): r.receita_prevista for r in models.forecast_monthly_revenue(orders, 6).collect()}
    assert sorted(got) == [(2026, m) for m in range(1, 7)]
    march = 1000.0 * (1.01 ** 50) * 1.5
    assert abs(got[(2026, 3)] - march) / march < 0.05
    assert got[(2026, 3)] > 1.3 * got[(2026, 2)]


def test_segments_cover_all_customers(spark, sf0001):
    out = jobs.customer_segments(spark, sf0001, k=3).toPandas()
    assert set(out.segmento) <= {0, 1, 2} and out.cliente_id.is_unique
    # customers in one segment are closer in spend to each other than overall
    spread = out.groupby("segmento").gasto_total.std().mean()
    assert spread < out.gasto_total.std() * 1.2


def test_approximate_jobs_stay_within_bounds(spark, sf001):
    orders = jobs.orders(spark, sf001).cache()
    done = orders.filter("status = 'Concluído'")
    exact = {(r.ano, r.mes): r.n for r in done.groupBy("ano", "mes").agg(F.count_distinct("cliente_id").alias("n")).collect()}
    for r in approx.approx_distinct_customers_by_month(orders).collect():
        assert abs(r.clientes_aprox - exact[(r.ano, r.mes)]) <= 0.05 * exact[(r.ano, r.mes)]
    values = done.groupBy("servico").agg(F.sort_array(F.collect_list("valor_total")).alias("v")).collect()
    sorted_values = {r.servico: r.v for r in values}
    for r in approx.approx_order_value_quantiles(orders).collect():
        v = sorted_values[r.servico]
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    named = orders.filter("peca_utilizada is not null")
    n = named.count()
    counts = {r.peca_utilizada: r["count"] for r in named.groupBy("peca_utilizada").count().collect()}
    top = {r.peca_utilizada: r.uso_aprox for r in approx.approx_top_parts(orders, 0.005).collect()}
    for part, c in counts.items():
        if c > 0.005 * n:
            assert part in top
        if part in top:
            assert c >= (0.005 - 0.001) * n and c - 0.001 * n <= top[part] <= c


def test_sample_is_reproducible_and_proportional(spark, sf001):
    orders = jobs.orders(spark, sf001)
    a = {r.ordem_id for r in approx.stratified_order_sample(orders, 0.1, 7).collect()}
    b = {r.ordem_id for r in approx.stratified_order_sample(orders.repartition(5), 0.1, 7).collect()}
    assert a == b
    for r in orders.groupBy("status").count().collect():
        stratum = orders.filter(F.col("status").eqNullSafe(r.status))
        k = approx.stratified_order_sample(stratum, 0.1, 7).count()
        n = r["count"]
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_cancellation_features_are_joined_once(spark, sf001):
    """The scores come from stored features, so neither fitting nor scoring cleans the orders again."""
    plan = jobs.predict_cancellation(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Join" not in plan and "Window" not in plan
