"""Jobs that write: they follow their exports and feeds as these change."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rows import raw_table
from torque import jobs
from torque.__main__ import parameter
from torque.plans import cleaning, operations, quality
from torque.sources.lake import read_batches, read_raw, read_report, work_root, write_raw_csv
from torque.sources.schemas import RAW_TABLES
from torque.streaming.versions import valid_versions


def _exports(source: str, but: str = "") -> str:
    """A folder with links to all exports in ``source`` but one."""
    folder = tempfile.mkdtemp(prefix="exports-")
    for name in os.listdir(source):
        if name != but:
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_follow_a_feed_of_several_files(spark, sf0001, sf001):
    folder = _exports(sf0001, but="ordens_lotes.parquet")
    feed = os.path.join(folder, "ordens_lotes.parquet")
    rows = spark.read.parquet(os.path.join(sf0001, "ordens_lotes.parquet"))

    def check():
        batch = read_batches(spark, folder)
        assert _rows(jobs.stream_ingest_order_batches(spark, folder)) == _rows(valid_versions(batch))
        assert jobs.streaming_arrival_counts(spark, folder).agg(F.sum("linhas")).first()[0] == batch.count()

    rows.repartition(3).write.parquet(feed)
    check()
    more = spark.read.parquet(os.path.join(sf001, "ordens_lotes.parquet")).limit(300)
    more.write.mode("append").parquet(feed)
    check()
    rows.limit(50).write.mode("overwrite").parquet(feed)  # the feed is replaced
    check()


def test_reports_follow_replaced_exports_and_the_merge(spark, sf0001):
    folder = _exports(sf0001, but="ordens.parquet")
    orders = os.path.join(folder, "ordens.parquet")
    raw = spark.read.parquet(os.path.join(sf0001, "ordens.parquet"))

    def reported():
        jobs.publish_reports(spark, folder).collect()
        path = f"{jobs._lake(spark, folder)}/results/receita_por_servico"
        return read_report(spark, path).agg(F.sum("total_ordens")).first()[0]

    def completed(df):
        return df.where("status = 'Concluído'").count()

    raw.limit(200).write.parquet(orders)
    assert reported() == completed(jobs.clean_orders(spark, folder))
    raw.write.mode("overwrite").parquet(orders)
    assert reported() == completed(jobs.clean_orders(spark, folder))
    merged = _rows(jobs.upsert_order_batches(spark, folder).select("ordem_id", "status", "valor_total"))
    assert reported() == completed(jobs.merged_orders(spark, folder))
    again = jobs.upsert_order_batches(spark, folder).select("ordem_id", "status", "valor_total")
    assert _rows(again) == merged


def test_audit_notices_reports_older_than_the_orders(spark, sf0001):
    folder = _exports(sf0001)
    audit = {r.relatorio: r for r in jobs.audit_published_reports(spark, folder).collect()}
    assert len(audit) == 6 and all(r.confere for r in audit.values())
    for report in ("receita_por_servico", "receita_mensal", "formas_pagamento"):
        assert audit[report].cobertura_pct == 100 and audit[report].receita_relatorio == audit[report].receita_base
    assert audit["pecas_mais_utilizadas"].ordens_base == jobs.orders(spark, folder).where("peca_utilizada is not null").count()
    jobs.upsert_order_batches(spark, folder).count()
    later = {r.relatorio: r for r in jobs.audit_published_reports(spark, folder).collect()}
    assert not later["receita_mensal"].confere
    assert later["receita_mensal"].ordens_relatorio == audit["receita_mensal"].ordens_relatorio


def test_lake_rebuilt_from_csv_equals_the_direct_one(spark, sf0001):
    rebuilt = {(r.camada, r.tabela): r.linhas for r in jobs.rebuild_lake_from_csv(spark, sf0001).collect()}
    assert len(rebuilt) == 25
    for table, read, written in jobs.clean_raw_tables(spark, sf0001).collect():
        assert (rebuilt["raw", table], rebuilt["processed", table]) == (read, written)
    direct = {("results", r.relatorio): r.linhas for r in jobs.publish_reports(spark, sf0001).collect()}
    assert direct.items() <= rebuilt.items()
    assert spark.table("receita_mensal").count() == rebuilt["results", "receita_mensal"]


def test_dashboard_exports_plain_money(spark, sf0001):
    cards = jobs.refresh_dashboard(spark, sf0001).collect()
    assert len(cards) == 11
    folder = f"{jobs._lake(spark, sf0001)}/dashboard"
    exported = read_report(spark, f"{folder}/kpi_completed_revenue", "receita_concluida string").first()[0]
    assert exported == f"{jobs.kpi_completed_revenue(spark, sf0001).first()[0]:.2f}"


def test_csv_exports_clean_like_parquet_in_any_column_order(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-")
    for table in RAW_TABLES:
        df = read_raw(spark, sf0001, table)
        write_raw_csv(df.select(sorted(df.columns)), f"{folder}/{table}")
    counts = jobs.clean_raw_tables(spark, folder, formato="csv")
    assert _rows(counts) == _rows(jobs.clean_raw_tables(spark, sf0001))


def test_parsers_reject_overflow_rounding_and_line_breaks(spark):
    good = {"ordem_id": "OS1", "cliente_id": "C", "valor_servico": "10", "data_entrada": "2024-01-01", "data_saida": "2024-01-02"}
    rows = [good, good | {"ordem_id": "OS2", "valor_servico": "9" * 400}, good | {"ordem_id": "OS3", "data_entrada": "2024-01-01\n"}]
    assert [r.ordem_id for r in cleaning.clean_orders(raw_table(spark, "ordens", rows)).collect()] == ["OS1"]
    customer = {"cliente_id": "C", "nome": "n", "ano_veiculo": "2010.99999999999", "data_cadastro": "2020-01-01"}
    assert cleaning.clean_customers(raw_table(spark, "clientes", [customer])).first().ano_veiculo == 2010


def test_quarantine_spreads_a_row_repeated_very_often(spark):
    row = {"ordem_id": "OS1", "cliente_id": "C", "valor_servico": "10", "data_entrada": "2024-01-01", "data_saida": "2024-01-02"}
    raw = raw_table(spark, "ordens", [row]).crossJoin(spark.range(50_000)).drop("id")
    sizes = quality.quarantine_rejected_orders(raw).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 49_999
    assert len(sizes) > 1


def test_rollup_has_a_total_without_completed_orders(spark, sf0001):
    none = jobs.clean_orders(spark, sf0001).where("false")
    assert [(r.nivel, r.total_ordens) for r in operations.revenue_rollup_service_payment(none).collect()] == [("total", 0)]


def test_a_cluster_needs_a_shared_working_folder():
    conf = SimpleNamespace(get=lambda key, default: None)
    context = SimpleNamespace(getConf=lambda: conf, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(sparkContext=context))


def test_command_line_parameters_are_typed():
    given = ["k=5", "fracao=0.5", "a=true", "b=false", "inicio=2024-01-01", "nome=Ana"]
    assert [parameter(p)[1] for p in given] == [5, 0.5, True, False, "2024-01-01", "Ana"]
