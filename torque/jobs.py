"""Entry points: each job takes a Spark session and the folder of raw exports.

A job reads the raw tables it needs (Parquet exports named ``<table>.parquet``
in ``source_dir``), cleans them and runs one plan. Jobs return a lazy
DataFrame; nothing is collected to the driver. Parameters default to the
shop's usual choices and can be passed as keywords.
"""

from __future__ import annotations

import hashlib
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.plans import (
    approx,
    cleaning,
    dashboard,
    deliveries,
    inventory,
    levels,
    masking,
    operations,
    quality,
    reports,
    timeseries,
    totals,
)
from torque.plans import customers as customer_plans
from torque.plans import batches, models, publishing
from torque.plans.dashboard import Filters
from torque.sources.lake import (
    committed_versions,
    file_states,
    read_batches,
    read_raw,
    read_table,
    register_views,
    work_root,
    write_raw_csv,
    write_table,
)
from torque.sources.schemas import BATCH_TABLE, RAW_TABLES
from torque.sources.snapshots import publish_snapshot, snapshots
from torque.streaming import feeds
from torque.streaming.versions import latest_versions, valid_versions


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_raw(spark, source_dir, table)


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_orders(raw(spark, source_dir, "ordens"))


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_customers(raw(spark, source_dir, "clientes"))


def parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_parts(raw(spark, source_dir, "pecas"))


def stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_stock(raw(spark, source_dir, "estoque"))


# -- cleaners --------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers(spark, source_dir)


def clean_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return parts(spark, source_dir)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders(spark, source_dir)


def clean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock(spark, source_dir)


# -- batch reports ---------------------------------------------------------

def revenue_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_service(orders(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(orders(spark, source_dir))


def top_mechanics(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_mechanics(orders(spark, source_dir), k)


def recurring_customers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return reports.recurring_customers(orders(spark, source_dir), customers(spark, source_dir), k)


def most_used_parts(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return reports.most_used_parts(orders(spark, source_dir), parts(spark, source_dir), k)


def payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_methods(orders(spark, source_dir))


# -- dashboard -------------------------------------------------------------

def _filters(inicio=None, fim=None, mecanico=None, status=None) -> Filters:
    return Filters(inicio, fim, mecanico, status)


def filter_orders(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.filter_orders(orders(spark, source_dir), _filters(**filters))


def kpi_completed_orders(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.kpi_completed_orders(orders(spark, source_dir), _filters(**filters))


def kpi_completion_rate(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.kpi_completion_rate(orders(spark, source_dir), _filters(**filters))


def kpi_completed_revenue(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.kpi_completed_revenue(orders(spark, source_dir), _filters(**filters))


def kpi_average_ticket(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.kpi_average_ticket(orders(spark, source_dir), _filters(**filters))


def kpi_summary(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.kpi_summary(orders(spark, source_dir), _filters(**filters))


def card_monthly_revenue(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_monthly_revenue(orders(spark, source_dir), _filters(**filters))


def card_revenue_mix(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_revenue_mix(orders(spark, source_dir), _filters(**filters))


def card_revenue_by_service(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_revenue_by_service(orders(spark, source_dir), _filters(**filters))


def card_top_mechanics(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_top_mechanics(orders(spark, source_dir), _filters(**filters))


def card_payment_methods(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_payment_methods(orders(spark, source_dir), _filters(**filters))


def card_recurring_customers(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_recurring_customers(orders(spark, source_dir), _filters(**filters))


def card_most_used_parts(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    return dashboard.card_most_used_parts(orders(spark, source_dir), _filters(**filters))


def period_comparison(
    spark: SparkSession,
    source_dir: str,
    atual=None,
    anterior=None,
) -> DataFrame:
    """Each period is a pair of dates. Defaults compare the calendar year of
    the latest check-in with the one before."""
    cleaned = orders(spark, source_dir)
    year = F.year(customer_plans.latest_check_in(cleaned))
    whole = lambda y: (F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31)))
    return dashboard.period_comparison(cleaned, atual or whole(year), anterior or whole(year - 1))


# -- customers -------------------------------------------------------------

def shared_taxpayer_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.shared_taxpayer_customers(customers(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.customer_cohort_retention(orders(spark, source_dir))


def customer_churn_flags(spark: SparkSession, source_dir: str, dias_limite: int = 180) -> DataFrame:
    return customer_plans.customer_churn_flags(
        orders(spark, source_dir), customers(spark, source_dir), dias_limite
    )


def revisit_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.revisit_intervals(orders(spark, source_dir))


def top_customers_by_state(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return customer_plans.top_customers_by_state(
        orders(spark, source_dir), customers(spark, source_dir), k
    )


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.customer_lifetime_summary(
        orders(spark, source_dir), customers(spark, source_dir)
    )


def revenue_by_state_and_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.revenue_by_state_and_make(
        orders(spark, source_dir), customers(spark, source_dir)
    )


def service_pair_affinity(spark: SparkSession, source_dir: str, suporte_min: float = 0.01) -> DataFrame:
    return customer_plans.service_pair_affinity(orders(spark, source_dir), suporte_min)


def customer_vehicle_age_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.customer_vehicle_age_mix(
        orders(spark, source_dir), customers(spark, source_dir)
    )


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person. Also writes the orders with the surviving ids
    as the table ``merged_customers/ordens`` of the lake."""
    folder, cleaned = f"{_lake(spark, source_dir)}/merged_customers", orders(spark, source_dir)
    write_table(
        customer_plans.merge_duplicate_customers(cleaned, customers(spark, source_dir)), f"{folder}/clientes"
    )
    merged = read_table(spark, f"{folder}/clientes")
    write_table(customer_plans.with_surviving_customers(cleaned, merged), f"{folder}/ordens")
    return merged


def mask_personal_data(
    spark: SparkSession, source_dir: str, segredo: str | None = None, k: int = 5
) -> DataFrame:
    """Customers without personal data. Also writes them and the orders with
    matching codes as tables in ``masked`` of the lake.

    Codes are the same in each run with the same ``segredo``; without one, each
    run draws its own.
    """
    secret = segredo.encode() if segredo else secrets.token_bytes(32)
    folder = f"{_lake(spark, source_dir)}/masked"
    write_table(masking.mask_customers(customers(spark, source_dir), secret, k), f"{folder}/clientes")
    write_table(masking.mask_orders(orders(spark, source_dir), secret), f"{folder}/ordens")
    return read_table(spark, f"{folder}/clientes")


# -- operations ------------------------------------------------------------

def open_orders_aging(spark: SparkSession, source_dir: str, data_referencia=None) -> DataFrame:
    """Defaults the reference date to the latest check-in in the orders."""
    cleaned = orders(spark, source_dir)
    ref = data_referencia or customer_plans.latest_check_in(cleaned)
    return operations.open_orders_aging(cleaned, ref)


def service_backlog_by_mechanic(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.service_backlog_by_mechanic(orders(spark, source_dir))


def daily_shop_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.daily_shop_occupancy(orders(spark, source_dir))


def mechanic_service_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.mechanic_service_matrix(orders(spark, source_dir))


def revenue_rollup_service_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.revenue_rollup_service_payment(orders(spark, source_dir))


def service_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.service_duration_stats(orders(spark, source_dir))


def service_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.service_price_outliers(orders(spark, source_dir))


def mechanic_rank_by_month(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return operations.mechanic_rank_by_month(orders(spark, source_dir), k)


def mechanic_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.mechanic_monthly_performance(orders(spark, source_dir))


def status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.status_mix_by_month(orders(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.payment_mix_by_month(orders(spark, source_dir))


def customer_return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_plans.customer_return_curve(orders(spark, source_dir), customers(spark, source_dir))


def usual_service_paths(spark: SparkSession, source_dir: str, suporte_min: float = 0.2) -> DataFrame:
    return customer_plans.usual_service_paths(orders(spark, source_dir), suporte_min)


# -- time series -----------------------------------------------------------

def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.month_over_month_revenue(orders(spark, source_dir))


def year_to_date_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.year_to_date_revenue(orders(spark, source_dir))


def rolling_30_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.rolling_30_day_revenue(orders(spark, source_dir))


# -- parts, stock and suppliers -------------------------------------------

def part_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.part_category_revenue(orders(spark, source_dir), parts(spark, source_dir))


def stock_balance_by_part(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.stock_balance_by_part(stock(spark, source_dir), parts(spark, source_dir))


def monthly_stock_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.monthly_stock_flow(stock(spark, source_dir), parts(spark, source_dir))


def part_reorder_alerts(spark: SparkSession, source_dir: str, dias: int = 30) -> DataFrame:
    return inventory.part_reorder_alerts(
        stock(spark, source_dir), orders(spark, source_dir), parts(spark, source_dir), dias
    )


def supplier_inbound_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.supplier_inbound_volume(stock(spark, source_dir))


def supplier_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.supplier_catalog_summary(parts(spark, source_dir))


def parts_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.parts_margin_by_category(
        parts(spark, source_dir), raw(spark, source_dir, "pecas")
    )


def order_part_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.order_part_suppliers(orders(spark, source_dir), stock(spark, source_dir))


def trace_stock_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.trace_stock_deliveries(stock(spark, source_dir))


# -- data quality ----------------------------------------------------------

def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: raw(spark, source_dir, t) for t in RAW_TABLES}


def raw_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_value_profile(_raw_tables(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_raw_tables(spark, source_dir))


def orphan_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_order_references(
        orders(spark, source_dir), customers(spark, source_dir), parts(spark, source_dir)
    )


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_quality_report(_raw_tables(spark, source_dir))


def quarantine_rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected order rows to the quarantine table and return it."""
    path = f"{_lake(spark, source_dir)}/quarantine/ordens"
    write_table(quality.quarantine_rejected_orders(raw(spark, source_dir, "ordens")), path)
    return read_table(spark, path)


# -- approximate analytics and sampling -----------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(orders(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(orders(spark, source_dir))


def approx_top_parts(spark: SparkSession, source_dir: str, fracao: float = 0.005) -> DataFrame:
    return approx.approx_top_parts(orders(spark, source_dir), fracao)


def stratified_order_sample(
    spark: SparkSession, source_dir: str, fracao: float = 0.01, seed: int = 42
) -> DataFrame:
    return approx.stratified_order_sample(orders(spark, source_dir), fracao, seed)


# -- re-sent orders: streams, merge and late arrivals ----------------------

def stream_ingest_order_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch the versions stream up (exactly-once landing), then publish the
    valid cleaned versions it holds as a processed table and return that."""
    feed = f"{source_dir}/{BATCH_TABLE}.parquet"
    folder = feeds.feed_folder(spark, feed, "order-versions")
    feeds.land_versions(spark, feed, f"{folder}/table", f"{folder}/checkpoint")
    write_table(feeds.read_landed_versions(spark, f"{folder}/table"), f"{folder}/valid")
    return read_table(spark, f"{folder}/valid")


def streaming_arrival_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct orders and completed rows per arrival hour."""
    feed = f"{source_dir}/{BATCH_TABLE}.parquet"
    folder = feeds.feed_folder(spark, feed, "hourly-arrivals")
    feeds.land_hourly_counts(spark, feed, f"{folder}/table", f"{folder}/checkpoint")
    return feeds.hourly_counts(spark, f"{folder}/table")


def streaming_live_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four KPIs over each order's latest valid version in the stream."""
    current = latest_versions(stream_ingest_order_batches(spark, source_dir))
    return dashboard.live_kpis(current)


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_versions(read_batches(spark, source_dir))


def merged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return batches.merge_versions(orders(spark, source_dir), _versions(spark, source_dir))


def upsert_order_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the re-sent versions into the processed orders table: its next
    committed version holds the merged orders, which later reports read.

    ``clean_raw_tables`` starts again from the exports alone; merge again after it."""
    path = f"{_processed(spark, source_dir)}/ordens"
    write_table(batches.merge_versions(read_table(spark, path), _versions(spark, source_dir)), path)
    return read_table(spark, path)


def monthly_revenue_after_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue refreshed after the merge, recomputing touched months only."""
    base = orders(spark, source_dir)
    versions = _versions(spark, source_dir)
    merged = batches.merge_versions(base, versions)
    return batches.refresh_monthly_revenue(
        reports.monthly_revenue(base), merged, batches.touched_months(base, versions)
    )


def order_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every past state of each order as the table ``history/ordens`` of the lake and return it."""
    path = f"{_lake(spark, source_dir)}/history/ordens"
    write_table(batches.order_version_history(orders(spark, source_dir), _versions(spark, source_dir)), path)
    return read_table(spark, path)


def late_arrival_report(spark: SparkSession, source_dir: str, limite_dias: int = 30) -> DataFrame:
    return batches.late_arrival_report(_versions(spark, source_dir), limite_dias)


def workload_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting shifts in the share of mechanics and services, over the merged orders."""
    return levels.workload_level_shifts(merged_orders(spark, source_dir))


# -- lake jobs: cleaning, publishing, dashboard export ---------------------

def _lake(spark: SparkSession, source_dir: str) -> str:
    """The shared-folder lake area that belongs to the exports as they are now.

    Replaced exports get an area of their own, so no job ever reports from
    tables that were cleaned from older files.
    """
    places = [f"{source_dir}/{table}{ending}" for table in RAW_TABLES for ending in (".parquet", "")]
    files = [state for place in places for state in file_states(spark, place)]
    digest = hashlib.sha1(repr((source_dir, files)).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/lake/{digest}"


def _processed(spark: SparkSession, source_dir: str) -> str:
    """The processed tables of the current exports, cleaned first if they are not there yet."""
    processed = f"{_lake(spark, source_dir)}/processed"
    if not all(committed_versions(spark, f"{processed}/{t}") for t in RAW_TABLES):
        publishing.clean_raw_tables(spark, source_dir, processed)
    return processed


def clean_raw_tables(spark: SparkSession, source_dir: str, formato: str = "parquet") -> DataFrame:
    """Clean the four raw exports (``parquet`` or ``csv``) into processed tables; rows read and written."""
    return publishing.clean_raw_tables(
        spark, source_dir, f"{_lake(spark, source_dir)}/processed", formato
    )


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six reports as CSV from the processed tables."""
    return publishing.publish_reports(
        spark, _processed(spark, source_dir), f"{_lake(spark, source_dir)}/results"
    )


def audit_published_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the published report files with the processed tables; publish them first if missing."""
    processed, results = _processed(spark, source_dir), f"{_lake(spark, source_dir)}/results"
    if not all(committed_versions(spark, f"{results}/{folder}") for folder in reports.REPORT_FOLDERS.values()):
        publishing.publish_reports(spark, processed, results)
    return publishing.audit_reports(spark, processed, results)


def rebuild_lake_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the exports as CSV and rebuild tables, reports and cards from those files alone.

    All 25 results are counted; tables, reports and cards become views.
    """
    lake = f"{_lake(spark, source_dir)}/from-csv"
    for table in RAW_TABLES:
        write_raw_csv(raw(spark, source_dir, table), f"{lake}/raw/{table}")
    cleaned = publishing.clean_raw_tables(spark, f"{lake}/raw", f"{lake}/processed", "csv")
    published = publishing.publish_reports(spark, f"{lake}/processed", f"{lake}/results")
    cards = publishing.refresh_dashboard(spark, read_table(spark, f"{lake}/processed/ordens"), f"{lake}/dashboard")
    register_views(spark, f"{lake}/processed", f"{lake}/results")
    register_views(spark, f"{lake}/processed", f"{lake}/dashboard")
    layers = [
        ("raw", cleaned.select("tabela", "linhas_lidas")),
        ("processed", cleaned.select("tabela", "linhas_gravadas")),
        ("results", published),
        ("dashboard", cards),
    ]
    counted = [rows.toDF("tabela", "linhas").select(F.lit(name).alias("camada"), "tabela", "linhas") for name, rows in layers]
    return reduce(DataFrame.unionByName, counted)


def refresh_dashboard(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    """Compute and export the eleven dashboard cards for one filter set."""
    processed = read_table(spark, f"{_processed(spark, source_dir)}/ordens")
    return publishing.refresh_dashboard(
        spark, processed, f"{_lake(spark, source_dir)}/dashboard", _filters(**filters)
    )


def publish_lake_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a new lake's tables as version 1 and the merged orders as version 2; rows per table of both."""
    lake = f"{_lake(spark, source_dir)}/snapshots/{uuid.uuid4().hex}"
    cleaned = {t: clean(raw(spark, source_dir, t)) for t, clean in cleaning.CLEANERS.items()}
    first = publish_snapshot(spark, lake, cleaned)
    merged = batches.merge_versions(first.table("ordens"), _versions(spark, source_dir))
    publish_snapshot(spark, lake, {"ordens": merged.select(*cleaning.CLEAN_ORDER_COLUMNS)})
    rows = [
        (version, name, snapshot.table(name).count())
        for version, snapshot in snapshots(spark, lake).items() for name in snapshot.folders
    ]
    return spark.createDataFrame(rows, "versao int, tabela string, linhas long")


def build_dashboard_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily totals that answer every dashboard card; those per day, mechanic and status."""
    path = f"{_lake(spark, source_dir)}/dashboard-totals"
    write_table(totals.daily_totals(orders(spark, source_dir)), path)
    return totals.by_day(read_table(spark, path))


# -- models ----------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    cleaned = orders(spark, source_dir)
    ref = customer_plans.latest_check_in(cleaned)
    return models.customer_segments(cleaned, customers(spark, source_dir), ref, k)


def forecast_monthly_revenue(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    return models.forecast_monthly_revenue(orders(spark, source_dir), horizon)


def predict_service_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.predict_service_days(orders(spark, source_dir))


def predict_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.predict_cancellation(orders(spark, source_dir), customers(spark, source_dir))


def forecast_part_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.forecast_part_demand(orders(spark, source_dir))

