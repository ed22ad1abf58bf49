"""Refreshing from full exports, whole-lake versions and stored dashboard totals."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from rows import raw_table
from torque import jobs
from torque.plans import cleaning, dashboard, refresh, totals
from torque.plans.dashboard import Filters
from torque.sources.lake import committed_versions, read_table, work_root
from torque.sources.snapshots import open_snapshot, publish_snapshot, snapshots


def made_up_order(number: int, **values) -> dict:
    return {"ordem_id": f"OS{number}", "cliente_id": "CLI1", "mecanico": "M", "servico": "Motor", "valor_servico": "10",
            "data_entrada": "2024-01-01", "data_saida": "2024-01-02", "status": "Concluído", "pagamento": "Pix", **values}


@pytest.fixture
def folder(spark) -> str:
    return f"{work_root(spark)}/test-{uuid.uuid4().hex}"


def test_refresh_follows_each_export(spark, folder):
    first = [made_up_order(i) for i in range(1, 7)] + [made_up_order(9, valor_servico="x"), {"servico": "no id"}]
    second = [
        made_up_order(1), made_up_order(1),  # an exact repeat
        made_up_order(2, status="Cancelado"),
        made_up_order(3, valor_servico="-1"),  # invalid now
        made_up_order(4, valor_servico="10.0"),  # other text, same value
        made_up_order(5), made_up_order(5, cliente_id="CLI0"),  # another row that comes first
        made_up_order(7), made_up_order(9, valor_servico="3", valor_peca="-0"),
    ]
    changes = lambda rows: {(r.ordem_id, r.mudanca) for r in refresh.refresh_orders(spark, raw_table(spark, "ordens", rows), folder).collect()}
    assert changes(first) == {(f"OS{i}", "incluida") for i in range(1, 7)}
    assert changes(second) == {
        ("OS2", "alterada"), ("OS3", "excluida"), ("OS5", "alterada"), ("OS6", "excluida"), ("OS7", "incluida"), ("OS9", "incluida")
    }
    stored = read_table(spark, f"{folder}/ordens")
    assert sorted(stored.collect()) == sorted(cleaning.clean_orders(raw_table(spark, "ordens", second)).collect())
    versions = committed_versions(spark, f"{folder}/ordens")
    assert changes(second[::-1]) == set() and committed_versions(spark, f"{folder}/ordens") == versions


def test_refresh_cleans_only_changed_orders(spark, folder, monkeypatch):
    rows = [made_up_order(i) for i in range(50)]
    refresh.refresh_orders(spark, raw_table(spark, "ordens", rows), folder)
    cleaned = []
    clean = refresh.clean_orders
    monkeypatch.setattr(refresh, "clean_orders", lambda raw: cleaned.append(raw.count()) or clean(raw))
    refresh.refresh_orders(spark, raw_table(spark, "ordens", [*rows[1:], made_up_order(60)]), folder)
    assert cleaned == [1]


def test_refresh_recovers_from_a_stop_before_the_fingerprints(spark, folder, monkeypatch):
    first, second = ([made_up_order(i, status=s) for i in range(5)] for s in ("Concluído", "Cancelado"))
    refresh.refresh_orders(spark, raw_table(spark, "ordens", first), folder)
    write = refresh.write_table

    def stopping(df, path):
        if path.endswith("impressoes"):
            raise InterruptedError
        return write(df, path)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "write_table", stopping)
        refresh.refresh_orders(spark, raw_table(spark, "ordens", second), folder)
    refresh.refresh_orders(spark, raw_table(spark, "ordens", second), folder)
    stored = read_table(spark, f"{folder}/ordens")
    assert stored.count() == 5 and {r.status for r in stored.collect()} == {"Cancelado"}


def test_a_reader_keeps_its_version(spark, folder):
    rows = lambda n: spark.range(n)
    publish_snapshot(spark, folder, {"a": rows(1), "b": rows(1)})
    reader = open_snapshot(spark, folder)
    publish_snapshot(spark, folder, {"a": rows(2)})
    assert [reader.table(t).count() for t in "ab"] == [1, 1]
    newest = open_snapshot(spark, folder)
    assert newest.version == 2 and [newest.table(t).count() for t in "ab"] == [2, 1]
    assert newest.folders["b"] == reader.folders["b"]
    assert open_snapshot(spark, folder, 1).folders == reader.folders
    with pytest.raises(FileNotFoundError):
        open_snapshot(spark, folder, 3)


def test_a_stop_between_two_tables_publishes_nothing(spark, folder):
    publish_snapshot(spark, folder, {"a": spark.range(1), "b": spark.range(1)})
    failing = spark.range(1).select(F.raise_error(F.lit("stopped here")).alias("id"))
    with pytest.raises(Exception, match="stopped here"):
        publish_snapshot(spark, folder, {"a": spark.range(5), "b": failing})
    assert list(snapshots(spark, folder)) == [1] and open_snapshot(spark, folder).table("a").count() == 1
    assert publish_snapshot(spark, folder, {"b": spark.range(3)}).version == 2
    assert [open_snapshot(spark, folder).table(t).count() for t in "ab"] == [1, 3]


def test_snapshot_job_counts_both_versions(spark, sf0001):
    got = {(r.versao, r.tabela): r.linhas for r in jobs.publish_lake_snapshot(spark, sf0001).collect()}
    want = {(v, t): clean(jobs.raw(spark, sf0001, t)).count() for t, clean in cleaning.CLEANERS.items() for v in (1, 2)}
    assert got == want | {(2, "ordens"): jobs.merged_orders(spark, sf0001).count()}


FILTERS = [
    None,
    Filters(inicio="2023-03-05", fim="2024-02-10"),
    Filters(status="Concluído"),
    Filters(status="Cancelado"),
    Filters(inicio="2030-01-01"),
]


@pytest.fixture(scope="module")
def stored_totals(spark, odd):
    cleaned = jobs.orders(spark, odd).cache()
    return cleaned, totals.daily_totals(cleaned).cache()


@pytest.mark.parametrize("card", sorted(totals.CARDS))
def test_cards_from_totals_equal_cards_from_orders(stored_totals, card):
    cleaned, daily = stored_totals
    busiest = cleaned.groupBy("mecanico").count().orderBy(F.desc("count")).first().mecanico
    for filters in [*FILTERS, Filters(mecanico=busiest, fim="2025-01-01")]:
        want, got = dashboard.CARDS[card](cleaned, filters), totals.CARDS[card](daily, filters)
        assert got.columns == want.columns and got.dtypes == want.dtypes
        ok, message = rows_equal(got.collect(), want.collect(), ordered=True)
        assert ok, message


def test_renewed_days_equal_new_totals(stored_totals):
    cleaned, daily = stored_totals
    changed = cleaned.where("ano <> 2023 OR mes <> 5").withColumn(
        "valor_total", F.when(F.col("data_entrada") == "2024-02-01", 1.0).otherwise(F.col("valor_total"))
    )
    days = cleaned.where("ano = 2023 AND mes = 5 OR data_entrada = '2024-02-01'").select("data_entrada")
    renewed = totals.renew_days(daily, changed, days)
    ok, message = rows_equal(renewed.collect(), totals.daily_totals(changed).collect(), ordered=False)
    assert ok, message


def test_changes_are_read_from_the_states_written(spark, folder):
    """Listing the changes joins nothing again."""
    rows = [made_up_order(i) for i in range(20)]
    refresh.refresh_orders(spark, raw_table(spark, "ordens", rows), folder)
    changes = refresh.refresh_orders(spark, raw_table(spark, "ordens", rows[3:]), folder)
    assert changes.count() == 3 and "Join" not in changes._jdf.queryExecution().optimizedPlan().toString()
