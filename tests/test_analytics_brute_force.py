"""Analytics jobs compared with straightforward pandas versions over the same
cleaned rows (cleaning itself is checked against reference SQL)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from torque import jobs
from torque.plans import customers as customer_plans
from torque.plans import operations, quality, timeseries
from torque.sources.lake import read_raw
from torque.sources.schemas import RAW_TABLES


def half_up(x: Decimal, places: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def cents(v: float) -> int:
    return int(Decimal(repr(v)).scaleb(2))


@pytest.fixture(scope="module")
def source(sf001):
    return sf001


@pytest.fixture(scope="module")
def orders_df(spark, source):
    return jobs.orders(spark, source).cache()


@pytest.fixture(scope="module")
def orders_pd(orders_df):
    return orders_df.toPandas()


def done(pdf):
    return pdf[pdf.status == "Concluído"]


def test_cohort_retention(orders_df, orders_pd):
    d = done(orders_pd).copy()
    d["m"] = d.ano * 12 + d.mes - 1
    first = d.groupby("cliente_id").m.min().rename("c")
    act = d[["cliente_id", "m"]].drop_duplicates().join(first, on="cliente_id")
    act["off"] = act.m - act.c
    counts = act.groupby(["c", "off"]).size()
    sizes = first.value_counts()
    want = {}
    for (c, off), n in counts.items():
        size = int(sizes[c])
        want[(c // 12, c % 12 + 1, int(off))] = (size, int(n), half_up(Decimal(100 * int(n)) / size, 2))
    got = {
        (r.coorte_ano, r.coorte_mes, r.meses_depois): (r.clientes_coorte, r.clientes_ativos, r.retencao_pct)
        for r in customer_plans.customer_cohort_retention(orders_df).collect()
    }
    assert got == want


def test_revisit_intervals(orders_df, orders_pd):
    want = {}
    for cid, g in done(orders_pd).groupby("cliente_id"):
        days = sorted(set(g.data_entrada))
        if len(days) < 2:
            continue
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        want[cid] = (len(days), half_up(Decimal(sum(gaps)) / len(gaps), 1), min(gaps), max(gaps))
    got = {r.cliente_id: tuple(r)[1:] for r in customer_plans.revisit_intervals(orders_df).collect()}
    assert got == want


def test_rolling_and_month_over_month(orders_df, orders_pd):
    d = done(orders_pd)
    by_day = d.groupby("data_entrada").valor_total.apply(lambda s: sum(cents(v) for v in s))
    n_day = d.groupby("data_entrada").size()
    lo, hi = min(by_day.index), max(by_day.index)
    got = {r.dia: r for r in timeseries.rolling_30_day_revenue(orders_df).collect()}
    day = lo
    while day <= hi:
        window = [day - dt.timedelta(days=k) for k in range(30)]
        rev = sum(int(by_day.get(w, 0)) for w in window)
        n = sum(int(n_day.get(w, 0)) for w in window)
        r = got[day]
        assert (r.receita_dia, r.receita_30d, r.ordens_30d) == (int(by_day.get(day, 0)) / 100, rev / 100, n)
        day += dt.timedelta(days=1)
    assert len(got) == (hi - lo).days + 1
    mom = {(r.ano, r.mes): r for r in timeseries.month_over_month_revenue(orders_df).collect()}
    monthly = d.groupby(["ano", "mes"]).valor_total.apply(lambda s: sum(cents(v) for v in s))
    keys = sorted(monthly.index)
    first, last = keys[0][0] * 12 + keys[0][1] - 1, keys[-1][0] * 12 + keys[-1][1] - 1
    assert len(mom) == last - first + 1
    prev = None
    for m in range(first, last + 1):
        key = (m // 12, m % 12 + 1)
        cur = int(monthly.get(key, 0))
        r = mom[key]
        assert r.receita_total == cur / 100
        assert r.receita_mes_anterior == (None if prev is None else prev / 100)
        want_growth = None if not prev else half_up(Decimal(100 * (cur - prev)) / prev, 2)
        assert r.crescimento_pct == want_growth
        prev = cur


def test_daily_occupancy(orders_df, orders_pd):
    active = orders_pd[orders_pd.status.fillna("") != "Cancelado"]
    per = {}
    for row in active.itertuples():
        day = row.data_entrada
        while day < row.data_saida:
            per.setdefault(day, {}).setdefault(row.mecanico, 0)
            per[day][row.mecanico] += 1
            day += dt.timedelta(days=1)
    got = {r.dia: (r.veiculos, r.max_por_mecanico) for r in operations.daily_shop_occupancy(orders_df).collect()}
    lo, hi = min(active.data_entrada), max(active.data_saida) - dt.timedelta(days=1)
    assert len(got) == (hi - lo).days + 1
    for day, (n, top) in got.items():
        counts = per.get(day, {})
        assert (n, top) == (sum(counts.values()), max(counts.values(), default=0))
    assert sum(n for n, _ in got.values()) == int(active.dias_servico.sum())


def test_service_pair_affinity(orders_df, orders_pd):
    d = done(orders_pd)
    d = d[d.servico.notna()]
    baskets = d.groupby("cliente_id").servico.apply(set)
    n = len(baskets)
    single = {}
    for b in baskets:
        for s in b:
            single[s] = single.get(s, 0) + 1
    pairs = {}
    for b in baskets:
        for a in b:
            for c in b:
                if a != c:
                    pairs[(a, c)] = pairs.get((a, c), 0) + 1
    want = {}
    for (a, c), k in pairs.items():
        if k / n >= 0.01:
            conf = k / single[a]
            want[(a, c)] = (k, k / n, conf, conf / (single[c] / n))
    got = {(r.servico_a, r.servico_b): tuple(r)[2:] for r in customer_plans.service_pair_affinity(orders_df).collect()}
    assert got.keys() == want.keys()
    for key, (k, sup, conf, lift) in want.items():
        gk, gsup, gconf, glift = got[key]
        assert gk == k and math.isclose(gsup, sup) and math.isclose(gconf, conf) and math.isclose(glift, lift)


def test_mechanic_rank_and_price_outliers(orders_df, orders_pd):
    d = done(orders_pd)
    got = {(r.ano, r.mes, r.posicao): r for r in operations.mechanic_rank_by_month(orders_df).collect()}
    for (ano, mes), g in d.groupby(["ano", "mes"], dropna=False):
        per = g.groupby("mecanico", dropna=False).valor_total.apply(lambda s: sum(cents(v) for v in s))
        month_total = int(per.sum())
        ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
        for pos, (mech, c) in enumerate(ranked, start=1):
            r = got[(ano, mes, pos)]
            assert (r.mecanico, r.receita_total) == (mech, c / 100)
            assert r.participacao_pct == half_up(Decimal(100 * c) / month_total, 2)
    outliers = {r.ordem_id: r for r in operations.service_price_outliers(orders_df).collect()}
    want = set()
    for _, g in orders_pd.groupby("servico", dropna=False):
        vals = [Decimal(repr(v)) for v in g.valor_servico]
        srt = sorted(vals)
        m = srt[math.ceil(len(srt) / 2) - 1]
        devs = sorted(abs(v - m) for v in vals)
        mad = devs[math.ceil(len(devs) / 2) - 1]
        for oid, v in zip(g.ordem_id, vals):
            if mad > 0 and abs(v - m) > 5 * mad:
                want.add(oid)
                assert outliers[oid].desvio == half_up((v - m) / mad, 2)
    assert set(outliers) == want


def test_quarantine_law_and_reasons(spark, source, orders_df):
    raw = read_raw(spark, source, "ordens")
    q = quality.quarantine_rejected_orders(raw)
    assert q.count() + orders_df.count() == raw.count()
    reasons = {r.motivo: r["count"] for r in q.groupBy("motivo").count().collect()}
    assert reasons.get("chave_nula", 0) == raw.filter("ordem_id is null").count()
    non_null = raw.filter("ordem_id is not null")
    assert reasons.get("duplicada", 0) == non_null.count() - non_null.select("ordem_id").distinct().count()


def test_profile_and_duplicates(spark, source):
    tables = {t: read_raw(spark, source, t) for t in RAW_TABLES}
    profile = {(r.tabela, r.coluna): r for r in quality.raw_value_profile(tables).collect()}
    dups = {(r.tabela, r.chave): (r.copias, r.versoes) for r in quality.duplicate_key_report(tables).collect()}
    for table, df in tables.items():
        pdf = df.toPandas()
        for col in pdf.columns:
            s = pdf[col]
            r = profile[(table, col)]
            nn = s.dropna()
            assert (r.linhas, r.nulos, r.distintos) == (len(s), int(s.isna().sum()), nn.nunique())
            assert r.com_espacos == int(nn.map(lambda v: v.startswith(" ") or v.endswith(" ")).sum())
        key = {"clientes": "cliente_id", "pecas": "peca_id", "ordens": "ordem_id", "estoque": "mov_id"}[table]
        keyed = pdf[pdf[key].notna()]
        for k, g in keyed.groupby(key):
            if len(g) >= 2:
                versions = len(g.astype(object).where(g.notna(), "\0").drop_duplicates())
                assert dups[(table, k)] == (len(g), versions)
        assert sum(1 for t, _ in dups if t == table) == int((keyed[key].value_counts() >= 2).sum())


def test_status_mix_law(orders_df):
    for r in operations.status_mix_by_month(orders_df).collect():
        assert r.concluido + r.em_andamento + r.aguardando_peca + r.cancelado + r.outros == r.total
