"""Level shifts against all possible cuts, and rules for merging, profiling and masking on made-up rows."""

from __future__ import annotations

import datetime as dt
import hmac
import math
import random
from itertools import combinations

import numpy as np
import pytest

from rows import raw_table
from torque.plans import batches, cleaning, levels, masking, quality


def every_cut(values: np.ndarray) -> tuple[int, ...]:
    """The best cuts by trying all of them."""
    n = len(values)
    fee = 4 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(spread + k * fee, 7), k, cuts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 3, 13).astype(float) + 4 * (np.arange(13) >= rng.integers(2, 13)) * (seed % 3)
    assert levels.best_cuts(values) == every_cut(values)


def test_flat_and_short_series_have_no_cuts():
    assert levels.best_cuts(np.full(48, 0.1)) == () and levels.best_cuts(np.array([0.0, 9, 0, 9, 0])) == ()


def test_planted_shift_is_found_in_a_growing_shop(spark):
    """The shop grows and has a season; only mechanic B's share rises, from a tenth to four tenths in month 13."""
    rows = []
    for month in range(24):
        orders = 10 * (4 + month // 3 + 3 * (month % 12 in (2, 9)))
        b = orders * (4 if month >= 12 else 1) // 10
        rows += [("B " if i < b else None, "Motor", 2022 + month // 12, month % 12 + 1) for i in range(orders)]
    got = levels.workload_level_shifts(spark.createDataFrame(rows, "mecanico string, servico string, ano int, mes int")).collect()
    assert [tuple(r)[:4] for r in got] == [("mecanico", "B", 2023, 1)]
    assert got[0].nivel_antes == pytest.approx(10) and got[0].nivel_depois == pytest.approx(40)


def test_an_older_version_never_replaces_a_newer_one(spark):
    """The newer version was merged from a feed file that is gone when the older one arrives."""
    raw = {"cliente_id": "C", "valor_servico": "5", "data_entrada": "2024-01-01", "data_saida": "2024-01-02"}
    base = cleaning.clean_orders(raw_table(spark, "ordens", [{"ordem_id": i, "status": "base", **raw} for i in "12"]))

    def version(status: str, day: int):
        sent = cleaning.clean_orders(raw_table(spark, "ordens", [{"ordem_id": "1", "status": status, **raw}]))
        return sent.selectExpr("*", f"timestamp'2024-05-{day:02d}' AS recebido_em")

    merged = batches.merge_versions(base, version("newer", 2))
    again = batches.merge_versions(merged, version("older", 1))
    assert sorted(again.collect()) == sorted(merged.collect())
    assert {(r.ordem_id, r.status, r.origem, r.recebido_em) for r in again.collect()} == {
        ("1", "newer", "lote", dt.datetime(2024, 5, 2)), ("2", "base", "base", None)
    }


def test_overflowing_prices_are_invalid(spark):
    orders = raw_table(spark, "ordens", [{"valor_servico": v} for v in ("1.5", "9" * 400, "NaN", "1,5", None)])
    profile = {r.coluna: r.invalidos for r in quality.raw_value_profile({"ordens": orders}).collect()}
    assert profile["valor_servico"] == 3 and sum(profile.values()) == 3


def test_codes_are_keyed_and_the_secret_stays_out_of_the_plan(spark):
    """The secret is made up."""
    secret = b"made-up-secret-of-this-test"
    customers = spark.createDataFrame([("CLI1",), (None,)], "cliente_id string")
    masked = customers.select(masking.keyed_code(customers.cliente_id, secret).alias("c"))
    assert [r.c for r in masked.collect()] == [hmac.digest(secret, b"CLI1", "sha256").hex(), None]
    plan = masked._jdf.queryExecution().toString().lower()
    hidden = [secret, *(bytes(b ^ pad for b in secret) for pad in (0x36, 0x5C))]
    assert not any(text in plan for h in hidden for text in (h.hex(), h.decode("latin-1").lower()))
