"""Dashboard laws on the real exports: narrowing filters never adds rows,
cards agree with the KPIs, and an empty comparison period is handled."""

from __future__ import annotations

import datetime as dt

import pytest

from torque import jobs
from torque.plans import dashboard


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return jobs.orders(spark, sf001).cache()


def test_narrowing_filters_never_adds_rows(orders):
    mech = orders.select("mecanico").where("mecanico is not null").first()[0]
    wide = dashboard.Filters(inicio="2022-01-01", fim="2025-12-31")
    narrow = dashboard.Filters(inicio="2023-01-01", fim="2023-06-30")
    narrower = dashboard.Filters(inicio="2023-01-01", fim="2023-06-30", mecanico=mech, status="Concluído")
    counts = [dashboard.filter_orders(orders, f).count() for f in (None, wide, narrow, narrower)]
    assert counts == sorted(counts, reverse=True)
    assert dashboard.filter_orders(orders, dashboard.Filters(status="Concluído")).where(
        "status is null"
    ).count() == 0


def test_cards_agree_with_kpis(orders):
    f = dashboard.Filters(inicio="2024-01-01", fim="2024-12-31")
    kpis = dashboard.kpi_summary(orders, f).first()
    monthly = dashboard.card_monthly_revenue(orders, f).collect()
    mix = {(r.ano, r.mes): r for r in dashboard.card_revenue_mix(orders, f).collect()}
    assert sum(r.total_ordens for r in monthly) == kpis.ordens_concluidas
    assert round(sum(r.receita_total for r in monthly), 2) == kpis.receita_concluida
    for r in monthly:
        m = mix[(r.ano, r.mes)]
        assert round(m.receita_servicos + m.receita_pecas, 2) == r.receita_total
    assert abs(kpis.ticket_medio * kpis.ordens_concluidas - kpis.receita_concluida) <= 0.01 * kpis.ordens_concluidas


def test_period_comparison_with_an_empty_period(orders):
    rows = {
        r.metrica: r
        for r in dashboard.period_comparison(
            orders, (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(1990, 1, 1), dt.date(1990, 12, 31))
        ).collect()
    }
    assert rows["ordens_concluidas"].valor_anterior == 0.0
    assert rows["ordens_concluidas"].variacao_pct is None
    assert rows["ticket_medio"].valor_anterior is None and rows["ticket_medio"].variacao is None
    assert rows["receita_total"].valor_anterior == 0.0
