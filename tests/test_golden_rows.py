"""Hand-written dirty rows with results worked out from the cleaning and
reporting rules. The names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import raw_table
from torque.plans import cleaning, dashboard, reports

D = dt.date


@pytest.fixture(scope="module")
def customers(spark):
    base = {"cpf": "1", "telefone": "1", "email": "a@b", "marca_veiculo": "X",
            "modelo_veiculo": "Y", "placa": "P"}
    rows = [
        {"cliente_id": "CLI1", "nome": " ana souza ", "cidade": "são PAULO ", "estado": " sp",
         "ano_veiculo": "2025", "data_cadastro": "2020-03-01"},
        {"cliente_id": "CLI1", "nome": " ana souza ", "cidade": "são PAULO ", "estado": " sp",
         "ano_veiculo": "2025", "data_cadastro": "2020-03-01"},
        {"cliente_id": "CLI2", "nome": "joão", "cidade": "rio de janeiro", "estado": "rj",
         "ano_veiculo": "1990", "data_cadastro": "31/12/2020"},
        {"cliente_id": "CLI3", "nome": None, "cidade": "natal", "estado": "rn",
         "ano_veiculo": "2010", "data_cadastro": "2020-03-01"},
        {"cliente_id": "CLI4", "nome": "bia", "cidade": "natal", "estado": "rn",
         "ano_veiculo": "2026", "data_cadastro": "2020-03-01"},
        {"cliente_id": "CLI5", "nome": "caio", "cidade": "natal", "estado": "rn",
         "ano_veiculo": "n/a", "data_cadastro": "2020-03-01"},
        {"cliente_id": None, "nome": "davi", "cidade": "natal", "estado": "rn",
         "ano_veiculo": "2010", "data_cadastro": "2020-03-01"},
        {"cliente_id": "CLI6", "nome": "edu", "cidade": "x-y", "estado": "rn",
         "ano_veiculo": "2010.0", "data_cadastro": "2023-02-30"},
    ]
    return cleaning.clean_customers(raw_table(spark, "clientes", [{**base, **r} for r in rows]))


@pytest.fixture(scope="module")
def parts(spark):
    rows = [
        ("PEC1", "100", "150"), ("PEC2", "80", "80"), ("PEC3", "30", "40"),
        ("PEC4", "200", "150"), ("PEC5", "0", "10"), ("PEC6", "NaN", "10"),
        ("PEC7", "1234,56", "2000"),
    ]
    data = [{"peca_id": i, "nome": " Motor - Junta 1 ", "categoria": "Motor ",
             "fornecedor": "F", "preco_custo": c, "preco_venda": s, "estoque_atual": "12.0"}
            for i, c, s in rows]
    return cleaning.clean_parts(raw_table(spark, "pecas", data))


ORDER_ROWS = [
    ("OS1", "CLI1", "M1", "Motor", "1000", "PEC1", "150", "2024-01-10", "2024-01-12", "Concluído", "Pix"),
    ("OS2", "CLI1", "M2", " Motor ", "500.01", None, None, "2024-01-31", "2024-02-01", " Concluído ", "Dinheiro"),
    ("OS3", "CLI2", "M1", "Câmbio", "900", "PEC4", "100", "2024-02-05", "2024-02-05", "Concluído", "Pix"),
    ("OS4", "CLI4", "M2", "Câmbio", "300", None, "50", "2024-02-10", "2024-02-13", "Concluído", "Pix"),
    ("OS5", "CLI2", "M1", "Motor", "200", "PEC1", "40", "2024-02-11", "2024-02-12", "Cancelado", "Pix"),
    ("OS6", "CLI2", "M2", "Motor", "100", "PEC2", "0", "2024-03-01", "2024-03-02", "concluido", "Dinheiro"),
    ("OS7", "CLI1", "M1", "Motor", "0", None, "0", "2024-03-01", "2024-03-02", "Concluído", "Pix"),
    ("OS8", "CLI1", "M1", "Motor", "10", None, "0", "2024-03-02", "2024-03-01", "Concluído", "Pix"),
    ("OS9", None, "M1", "Motor", "10", None, "0", "2024-03-01", "2024-03-02", "Concluído", "Pix"),
]


@pytest.fixture(scope="module")
def orders(spark):
    cols = cleaning.ORDER_COLUMNS
    return cleaning.clean_orders(
        raw_table(spark, "ordens", [dict(zip(cols, r)) for r in ORDER_ROWS])
    ).cache()


def test_customers(customers):
    got = {r.cliente_id: r for r in customers.collect()}
    assert sorted(got) == ["CLI1", "CLI2", "CLI6"]
    assert (got["CLI1"].nome, got["CLI1"].cidade, got["CLI1"].estado) == ("ANA SOUZA", "São Paulo", "SP")
    assert (got["CLI2"].nome, got["CLI2"].cidade, got["CLI2"].estado) == ("JOÃO", "Rio De Janeiro", "RJ")
    assert got["CLI2"].data_cadastro is None
    assert got["CLI6"].cidade == "X-y" and got["CLI6"].ano_veiculo == 2010
    assert got["CLI6"].data_cadastro is None


def test_parts(parts):
    got = {r.peca_id: r for r in parts.collect()}
    assert sorted(got) == ["PEC1", "PEC2", "PEC3"]
    assert [got[k].margem_pct for k in ("PEC1", "PEC2", "PEC3")] == [50.0, 0.0, 33.33]
    assert got["PEC1"].nome == "Motor - Junta 1" and got["PEC1"].categoria == "Motor"
    assert got["PEC1"].estoque_atual == 12


def test_orders(orders):
    got = {r.ordem_id: (r.valor_total, r.dias_servico) for r in orders.collect()}
    assert got == {
        "OS1": (1150.0, 2), "OS2": (500.01, 1), "OS3": (1000.0, 0), "OS4": (350.0, 3),
        "OS5": (240.0, 1), "OS6": (100.0, 1),
    }


def test_stock_signs_and_dedup(spark):
    cols = cleaning.STOCK_COLUMNS
    rows = [
        ("MOV1", "PEC1", "Entrada", "10", None, "2024-01-01", "M1"),
        ("MOV2", "PEC1", " Saída ", "4", None, "2024-01-02", "M1"),
        ("MOV3", "PEC1", "saida", "3", None, "2024-01-03", "M1"),
        ("MOV4", "PEC1", None, "2", None, "2024-02-30", "M1"),
        ("MOV5", None, "Entrada", "1", None, "2024-01-04", "M1"),
        ("MOV6", "PEC1", "Entrada", "0", None, "2024-01-05", "M1"),
        ("MOV6", "PEC1", "Entrada", "5", None, "2024-01-05", "M1"),
    ]
    out = cleaning.clean_stock(raw_table(spark, "estoque", [dict(zip(cols, r)) for r in rows]))
    got = {r.mov_id: (r.quantidade_signed, r.data, r.ano) for r in out.collect()}
    assert got == {
        "MOV1": (10, D(2024, 1, 1), 2024), "MOV2": (-4, D(2024, 1, 2), 2024),
        "MOV3": (3, D(2024, 1, 3), 2024), "MOV4": (2, None, None),
    }


def _lead(df, n):
    return [tuple(r)[:n] for r in df.collect()]


def test_batch_reports(orders, customers, parts):
    assert _lead(reports.revenue_by_service(orders), 5) == [
        ("Motor", 2, 1650.01, 825.01, 1.5), ("Câmbio", 2, 1350.0, 675.0, 1.5)]
    assert _lead(reports.monthly_revenue(orders), 5) == [
        (2024, 1, 2, 1650.01, 825.01), (2024, 2, 2, 1350.0, 675.0)]
    assert _lead(reports.top_mechanics(orders), 5) == [
        ("M1", 2, 2150.0, 1075.0, 1.0), ("M2", 2, 850.01, 425.01, 2.0)]
    assert _lead(reports.recurring_customers(orders, customers), 6) == [
        ("CLI1", 2, 1650.01, 825.01, D(2024, 1, 10), D(2024, 1, 31)),
        ("CLI2", 1, 1000.0, 1000.0, D(2024, 2, 5), D(2024, 2, 5))]
    assert _lead(reports.most_used_parts(orders, parts), 3) == [("PEC1", 2, 190.0), ("PEC2", 1, 0.0)]
    assert _lead(reports.payment_methods(orders), 4) == [
        ("Pix", 3, 2500.0, 833.33), ("Dinheiro", 1, 500.01, 500.01)]


def test_dashboard_cards(orders):
    kpis = dashboard.kpi_summary(orders).collect()[0]
    assert tuple(kpis) == (5, 83.33, 3100.01, 620.0)
    assert _lead(dashboard.card_revenue_mix(orders), 4) == [
        (2024, 1, 1500.01, 150.0), (2024, 2, 1200.0, 150.0), (2024, 3, 100.0, 0.0)]
    assert _lead(dashboard.card_recurring_customers(orders), 3) == [
        ("CLI1", 2, 1650.01), ("CLI2", 2, 1100.0), ("CLI4", 1, 350.0)]
    assert _lead(dashboard.card_most_used_parts(orders), 3) == [
        ("PEC1", 1, 150.0), ("PEC2", 1, 0.0), ("PEC4", 1, 100.0)]


def test_filters(orders):
    f = dashboard.Filters(inicio="2024-02-01", fim="2024-02-29", mecanico="M1")
    assert sorted(r.ordem_id for r in dashboard.filter_orders(orders, f).collect()) == ["OS3", "OS5"]
    cancelled = dashboard.kpi_summary(orders, dashboard.Filters(status="Cancelado")).collect()[0]
    assert tuple(cancelled) == (0, 0.0, None, None)
    nothing = dashboard.kpi_summary(orders, dashboard.Filters(inicio="2030-01-01")).collect()[0]
    assert tuple(nothing) == (0, None, None, None)
