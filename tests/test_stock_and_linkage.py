"""Deliveries, return curves and record linkage against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from torque import jobs
from torque.plans import customers, deliveries, linkage

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def movements() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(900):
        part = rng.choice(["P1", "P1", "P1", "P2", "P3", "p1"])
        units = rng.choice([-1, -3, -7, -20, 5, 12, 30]) if part != "P3" else -rng.randint(1, 4)
        day = None if rng.random() < 0.03 else DAY + dt.timedelta(rng.randint(0, 60))
        rows.append((f"M{rng.random():.9f}", part, units, day, rng.choice(["F1", "F2", None]) if units > 0 else None))
    return rows


def first_in_first_out(rows: list[tuple]) -> Counter:
    left, found = defaultdict(list), Counter()
    for mov, part, units, day, supplier in sorted((r for r in rows if r[3]), key=lambda r: (r[3], r[2] < 0, r[0])):
        if units > 0:
            left[part].append([mov, day, supplier, units])
            continue
        need = -units
        while need and left[part]:
            source = left[part][0]
            taken = min(need, source[3])
            found[part, mov, day, *source[:3]] += taken
            need, source[3] = need - taken, source[3] - taken
            left[part] = left[part][source[3] == 0 :]
        if need:
            found[part, mov, day, None, None, None] += need
    return found


STOCK = "mov_id string, peca_id string, quantidade_signed int, data date, fornecedor string"


@pytest.mark.parametrize("width", [7, 100_000])
def test_units_come_from_the_oldest_deliveries(spark, movements, width):
    got = deliveries.trace_stock_deliveries(spark.createDataFrame(movements, STOCK), width).collect()
    assert {tuple(r)[:-1]: r.unidades for r in got} == first_in_first_out(movements) and len(got) > 300


def test_traced_units_add_up(spark, odd):
    stock = jobs.stock(spark, odd).where("data is not null and quantidade_signed < 0")
    out = {r.mov_id: -r.quantidade_signed for r in stock.collect()}
    traced = Counter()
    for row in jobs.trace_stock_deliveries(spark, odd).collect():
        assert row.unidades >= 1 and (row.data_entrega is None or row.data_entrega <= row.data_saida)
        traced[row.mov_saida] += row.unidades
    assert traced == out


def test_orders_name_the_last_delivery(spark, movements):
    rng = random.Random(5)
    orders = [(f"O{i}", rng.choice(["P1", "P2", "P3", "P9", None]), DAY + dt.timedelta(rng.randint(-5, 70))) for i in range(300)]
    got = deliveries.order_part_suppliers(
        spark.createDataFrame(orders, "ordem_id string, peca_utilizada string, data_entrada date"),
        spark.createDataFrame(movements, STOCK),
    ).collect()
    want = set()
    for order, part, day in orders:
        known = [(d, m, s) for m, p, u, d, s in movements if p == part and u > 0 and d and s and d <= day]
        when, mov, supplier = max(known, default=(None, None, None))
        if part:
            want.add((order, part, day, mov, supplier, when, (day - when).days if when else None))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_return_curve_worked_by_hand(spark):
    """Waits of make X: 10 and 20 days ended, 5 (open), 30 (open); make NULL: one ended after 3, then 32 open."""
    visits = [("a", 0), ("a", 0), ("a", 10), ("a", 30), ("b", 5), ("c", 0), ("c", 3), ("d", 1)]
    rows = [(c, DAY + dt.timedelta(d), "Concluído") for c, d in visits] + [("a", DAY + dt.timedelta(35), "concluído")]
    orders = spark.createDataFrame(rows, "cliente_id string, data_entrada date, status string")
    makes = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", None)], "cliente_id string, marca_veiculo string")
    got = {(*r[:-1], round(r.sem_retorno, 12)) for r in customers.customer_return_curve(orders, makes).collect()}
    assert got == {("X", 10, 1, 3, round(2 / 3, 12)), ("X", 20, 1, 2, round(1 / 3, 12)), (None, 3, 1, 2, 0.5)}


def test_planted_typing_errors_are_linked(spark):
    """Names, numbers and addresses are made up; every second customer is in the register."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("BCDFGLMNPRST") + rng.choice("AEIOU") for _ in range(rng.randint(2, 4)))
    people = []
    for i in range(600):
        name = f"{word()} {word()}"
        people.append((f"C{i}", name, f"({rng.randint(11, 99)}) 9{rng.randint(10**7, 10**8)}", f" {name.replace(' ', '.')}@Example.com", word(), "SP"))

    def mistype(value: str) -> str | None:
        at, fate = rng.randrange(len(value)), rng.randrange(4)
        return [value, value[:at] + value[at + 1 :], value[:at] + "x" + value[at:], value[:at] + "x" + value[at + 1 :]][fate]

    again = [(f"R{p[0]}", mistype(p[1]), *[rng.choice([None, mistype(v), v]) for v in p[2:5]], p[5]) for p in people]
    columns = ", ".join(f"{c} string" for c in ("id", *linkage.FIELDS))
    register = linkage.comparable(spark.createDataFrame(people[::2], columns), "id").cache()
    records = linkage.comparable(spark.createDataFrame([*again, ("R", *[None] * 5)], columns), "id").cache()
    pairs = linkage.compared_pairs(records, register).cache()
    evidence = linkage.learn_evidence(pairs)
    linked = {r.id: r.cliente_id for r in linkage.link_records(records, pairs, evidence).collect()}
    right = sum(linked[f"R{p[0]}"] == p[0] for p in people[::2])
    assert len(linked) == len(people) + 1 and linked["R"] is None
    assert right >= 0.95 * 300 and right >= 0.98 * sum(v is not None for v in linked.values())
    twice = spark.createDataFrame([people[0], ("Z", *people[0][1:])], columns)
    assert [tuple(r)[:2] for r in linkage.likely_repeats(linkage.comparable(twice, "id"), evidence).collect()] == [("C0", "Z")]


def test_service_paths_equal_counting_every_path(spark):
    """Five customers; a path's services fall on ever later days, and one day may hold several."""
    rng = random.Random(9)
    visits = {(f"C{rng.randrange(5)}", rng.randrange(9), rng.choice("ABC")) for _ in range(60)}
    rows = [(c, DAY + dt.timedelta(d), s, "Concluído") for c, d, s in visits]
    rows += [rows[0], ("C0", DAY, None, "Concluído"), ("C9", DAY, "A", "Cancelado")]
    followed = Counter()
    for customer in {c for c, _, _ in visits}:
        paths = {(): -1}  # each path with the first day on which it is complete
        open_paths = dict(paths)
        while open_paths:
            longer: dict[tuple, int] = {}
            for path, day in open_paths.items():
                for c, d, s in visits:
                    if c == customer and d > day:
                        longer[(*path, s)] = min(d, longer.get((*path, s), 99))
            paths |= longer
            open_paths = longer
        followed.update(p for p in paths if len(p) > 1)
    orders = spark.createDataFrame(rows, "cliente_id string, data_entrada date, servico string, status string")
    got = {tuple(r.servicos): (r.clientes, r.suporte) for r in customers.usual_service_paths(orders, 0.6).collect()}
    assert got == {p: (n, n / 5) for p, n in followed.items() if n >= 3} and len(got) > 20
