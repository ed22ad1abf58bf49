"""Backlog, stock alerts, histories, merged and masked customers against plain
Python over the same cleaned rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from torque import jobs
from torque.plans import masking
from torque.sources.lake import read_table

DAY = dt.timedelta(days=1)
OPEN = ("Em andamento", "Aguardando peça")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


@pytest.fixture(scope="module")
def orders(spark, source):
    return jobs.clean_orders(spark, source).collect()


@pytest.fixture(scope="module")
def customers(spark, source):
    return jobs.clean_customers(spark, source).collect()


def money(values) -> Decimal:
    return sum((Decimal(str(v)) for v in values), Decimal(0))


def test_backlog_counts_each_day(spark, source, orders):
    last, want = max(o.data_entrada for o in orders), Counter()
    for o in orders:
        if o.status == "Cancelado":
            continue
        end = last if o.status in OPEN else min(last, o.data_saida - DAY)
        for age in range((end - o.data_entrada).days + 1):
            band = "0-7" if age <= 7 else "8-30" if age <= 30 else "31-90" if age <= 90 else ">90"
            want[o.data_entrada + age * DAY, o.mecanico, band] += 1
    got = jobs.service_backlog_by_mechanic(spark, source).collect()
    assert {(r.dia, r.mecanico, r.faixa): r.ordens_abertas for r in got} == want and len(got) == len(want)


def test_reorder_alerts_follow_each_day(spark, source, orders):
    stock, parts = jobs.clean_stock(spark, source).collect(), jobs.clean_parts(spark, source).collect()
    days = [o.data_entrada for o in orders] + [m.data for m in stock if m.data]
    first, last, want = min(days), max(days), set()
    moved, used = defaultdict(Counter), defaultdict(Counter)
    for m in stock:
        moved[m.peca_id][m.data or first] += m.quantidade_signed
    for o in orders:
        used[o.peca_utilizada][o.data_entrada] += 1
    for part in parts:
        balance, need, run = 0, 0, None
        turns = {first, last + DAY, *moved[part.peca_id]} | {d + n * DAY for d in used[part.peca_id] for n in (0, 30)}
        for day in sorted(d for d in turns if d <= last + DAY):  # nothing changes on other days
            balance += moved[part.peca_id][day]
            need += used[part.peca_id][day] - used[part.peca_id][day - 30 * DAY]
            if day <= last and balance < need:
                start, low, gap = run or (day, balance, 0)
                run = (start, min(low, balance), max(gap, need - balance))
            elif run:
                want.add((part.peca_id, run[0], day - DAY if day <= last else None, *run[1:]))
                run = None
    got = jobs.part_reorder_alerts(spark, source).collect()
    assert {(r.peca_id, r.inicio, r.fim, r.saldo_minimo, r.falta_maxima) for r in got} == want and len(got) == len(want)


def test_vehicle_bands_add_up_to_revenue_by_state_and_make(spark, source, orders, customers):
    years, want = {c.cliente_id: c.ano_veiculo for c in customers}, defaultdict(list)
    for o in orders:
        if o.status == "Concluído" and o.cliente_id in years:
            want[years[o.cliente_id] // 5 * 5].append(o)
    got = {r.faixa_ano: r for r in jobs.customer_vehicle_age_mix(spark, source).collect()}
    assert set(got) == {f"{b}-{b + 4}" for b in want}
    for b, rows in want.items():
        r = got[f"{b}-{b + 4}"]
        assert (r.total_ordens, r.clientes) == (len(rows), len({o.cliente_id for o in rows}))
        assert r.receita_total == float(money(o.valor_total for o in rows))
        assert abs(r.idade_media - sum(o.ano - years[o.cliente_id] for o in rows) / len(rows)) <= 0.0501
    states = jobs.revenue_by_state_and_make(spark, source).collect()
    assert money(r.receita_total for r in got.values()) == money(r.receita_total for r in states)


def test_history_ends_in_the_merged_orders(spark, source, orders):
    columns = list(orders[0].asDict()) if orders else []
    history = jobs.order_version_history(spark, source).collect()
    periods = defaultdict(list)
    for r in sorted(history, key=lambda r: r.versao):
        periods[r.ordem_id].append(r)
    for rows in periods.values():
        assert [r.versao for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valido_ate for r in rows] == [r.valido_de for r in rows[1:]] + [None]
        assert all([a[c] for c in columns] != [b[c] for c in columns] for a, b in zip(rows, rows[1:]))
    state = lambda r: tuple(r[c] for c in columns)
    merged = {r.ordem_id: state(r) for r in jobs.merged_orders(spark, source).collect()}
    assert {k: state(rows[-1]) for k, rows in periods.items()} == merged


def test_merged_customers_hold_every_id_once_and_keep_revenue(spark, source, orders, customers):
    merged = jobs.merge_duplicate_customers(spark, source).collect()
    assert sorted(i for r in merged for i in r.ids) == sorted(c.cliente_id for c in customers)
    by_id, spent = {c.cliente_id: c for c in customers}, defaultdict(list)
    for o in orders:
        if o.status == "Concluído":
            spent[o.cliente_id].append(o.valor_total)
    for r in merged:
        assert r.ids == sorted(r.ids) and r.cliente_id == r.ids[0]
        for c in ("nome", "telefone", "email", "cidade", "estado"):
            assert r[c] == next((by_id[i][c] for i in r.ids if by_id[i][c] is not None), None)
        assert r.gasto_total == float(money(v for i in r.ids for v in spent[i]))
        assert len({"".join(x for x in by_id[i].cpf or "" if x in "0123456789") for i in r.ids}) == 1
    path = f"{jobs._lake(spark, source)}/merged_customers/ordens"
    survivor = {i: r.cliente_id for r in merged for i in r.ids}
    got = {r.ordem_id: r.cliente_id for r in read_table(spark, path).collect()}
    assert got == {o.ordem_id: survivor.get(o.cliente_id, o.cliente_id) for o in orders}


def test_masked_tables_join_and_hide_rare_profiles(spark, source, orders, customers):
    """The secret is made up for the test."""
    secret = "not a real secret"
    code = lambda v: v if v is None else hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest()
    shared = Counter((c.estado, c.marca_veiculo, c.ano_veiculo) for c in customers)
    want = {}
    for c in customers:
        profile = (c.estado, c.marca_veiculo, c.ano_veiculo)
        want[code(c.cliente_id)] = profile if shared[profile] >= 2 else (None, None, None)
    got = jobs.mask_personal_data(spark, source, segredo=secret, k=2)
    assert got.columns == ["codigo", *masking.SHARED_COLUMNS]
    assert {r.codigo: tuple(r)[1:] for r in got.collect()} == want
    masked = read_table(spark, f"{jobs._lake(spark, source)}/masked/ordens").collect()
    assert {r.ordem_id: (r.codigo, r.mecanico) for r in masked} == {o.ordem_id: (code(o.cliente_id), code(o.mecanico)) for o in orders}


def test_part_demand_is_the_mean_of_the_year_before(spark, source, orders):
    month = lambda o: o.ano * 12 + o.mes - 1
    last, uses = max(map(month, orders)), Counter((o.peca_utilizada, month(o)) for o in orders if o.peca_utilizada is not None)
    want = {}
    for part in {p for p, _ in uses}:
        for k in range(-2, 4):
            before = last - 2 if k <= 0 else last + 1
            mean = sum(uses[part, before - n] for n in range(1, 13)) / 12
            want[part, last + k] = (pytest.approx(mean), uses[part, last + k] if k <= 0 else None)
    got = jobs.forecast_part_demand(spark, source).collect()
    assert {(r.peca_utilizada, r.ano * 12 + r.mes - 1): (r.uso_previsto, r.uso_real) for r in got} == want
