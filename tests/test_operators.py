"""Operators checked against brute-force versions on rows built here."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from torque.functions.exact import round_decimal_ratio, round_ratio
from torque.functions.parsing import (
    ascii_trim,
    parse_double,
    parse_iso_date,
    parse_whole_number,
)
from torque.operators.heavy_hitters import frequent_items
from torque.operators.quantiles import nearest_rank, nearest_rank_bucketed


def test_parsers(spark):
    texts = ["12", " 12.50 ", "-0.00", "1234,56", "NaN", "Infinity", "1e5", "n/a", ".5", "7.", None,
             "2010.7", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_double(F.col("t")), parse_whole_number(F.col("t"))).collect()
    doubles = [r[0] for r in got]
    whole = [r[1] for r in got]
    assert doubles == [12.0, 12.5, -0.0, None, None, None, None, None, 0.5, 7.0, None, 2010.7, 99999999999.0]
    assert whole == [12, 12, 0, None, None, None, None, None, 0, 7, None, 2010, None]
    dates = spark.createDataFrame(
        [("2023-02-28",), ("2023-02-30",), ("31/12/2023",), ("2023-2-3",), (" 2023-02-28",), (None,)],
        "t string",
    ).select(parse_iso_date(F.col("t"))).collect()
    assert [str(r[0]) if r[0] else None for r in dates] == ["2023-02-28", None, None, None, None, None]
    trimmed = spark.createDataFrame([("  a\t ",)], "t string").select(ascii_trim(F.col("t"))).first()[0]
    assert trimmed == " a\t"


def _half_up(num: Decimal, den: Decimal, places: int) -> float:
    exact = Decimal(num) / Decimal(den)
    return float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_round_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        n = rng.randint(1, 50000)
        cents = rng.randint(-10**9, 10**9)
        rows.append((Decimal(cents) / 100, n))
    # exact half-cent ties
    rows += [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.25"), 10), (Decimal("2.50"), 4)]
    df = spark.createDataFrame(rows, "s decimal(38,2), n long")
    got = df.select(round_ratio(F.col("s"), F.col("n"), 2, num_places=2)).collect()
    for (s, n), (value,) in zip(rows, got):
        assert value == _half_up(s, Decimal(n), 2), (s, n, value)
    ratios = spark.createDataFrame([(Decimal("150.00"), Decimal("100.00")), (Decimal("40.00"), Decimal("30.00")),
                                    (Decimal("-1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
                                   "a decimal(38,2), b decimal(38,2)")
    got = [r[0] for r in ratios.select(round_decimal_ratio(F.col("a") * 100, F.col("b"), 2)).collect()]
    assert got == [150.0, 133.33, -33.33, None]


def _nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered)) - 1]


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 40)) for _ in range(3000)]
    rows += [("c", 7)]  # a group of one
    df = spark.createDataFrame(rows, "g string, v int")
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", probs, count_name="n").collect()}
    for g in ["a", "b", None, "c"]:
        values = [v for k, v in rows if k == g]
        for name, p in probs.items():
            assert got[g][name] == _nearest_rank(values, p), (g, name)
        assert got[g].n == len(values)


@pytest.mark.parametrize("buckets", [2, 16, 256])
def test_bucketed_quantiles_equal_the_simple_ones(spark, buckets):
    rng = random.Random(buckets)
    rows = [(rng.choice(["a", "b", None]), round(rng.uniform(-50, 1000), 2)) for _ in range(5000)]
    rows += [("c", 5.0)] + [("d", float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    simple = {r.g: tuple(r)[1:] for r in nearest_rank(df, ["g"], "v", probs).collect()}
    bucketed = {r.g: tuple(r)[1:] for r in nearest_rank_bucketed(df, ["g"], "v", probs, buckets).collect()}
    assert simple == bucketed
    for g in ["a", "b", None, "c", "d"]:
        values = [v for k, v in rows if k == g]
        assert simple[g] == tuple(_nearest_rank(values, p) for p in probs.values())


def test_frequent_items_bounds(spark):
    rng = random.Random(3)
    items = [f"P{min(int(rng.paretovariate(1.2)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(i,) for i in items], "peca string").repartition(7)
    eps = 0.001
    summary, n_read = frequent_items(df, "peca", eps)
    got = {r.item: r["count"] for r in summary.collect()}
    assert n_read == len(items)
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    n = len(items)
    for item, count in exact.items():
        if count > eps * n:
            assert item in got
        if item in got:
            assert count - eps * n <= got[item] <= count


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dedup_survivor_ignores_partitioning(spark, sf001, partitions):
    from torque.plans import cleaning
    from torque.sources.lake import read_raw

    raw = read_raw(spark, sf001, "ordens")
    base = cleaning.clean_orders(raw).orderBy("ordem_id").collect()
    shuffled = cleaning.clean_orders(raw.repartition(partitions)).orderBy("ordem_id").collect()
    assert base == shuffled
