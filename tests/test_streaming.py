"""Streams over the re-sent order feed: any batch split, restart without
loss or repeats, and the same result as a batch computation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from torque.plans import batches, dashboard
from torque.sources.lake import read_batches
from torque.streaming import feeds
from torque.streaming.versions import latest_versions, valid_versions


def _split_feed(spark, source: str, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order; return their paths."""
    feed = read_batches(spark, source).withColumn(
        "__part", F.ntile(parts).over(Window.orderBy("recebido_em", "ordem_id"))
    )
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        feed.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_versions_stream_restart_equals_batch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(scratch, "staged")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    parts = _split_feed(spark, sf0001, staged, 4)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")

    def arrive(path):
        name = os.path.basename(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(inbox, f"{name}-{f}"))

    arrive(parts[0])
    arrive(parts[1])
    feeds.land_versions(spark, inbox, table, checkpoint, max_files_per_trigger=1)
    first = feeds.read_landed_versions(spark, table).count()
    # the stream stops; more files arrive; a restart picks up only the new ones
    arrive(parts[2])
    arrive(parts[3])
    feeds.land_versions(spark, inbox, table, checkpoint, max_files_per_trigger=1)
    feeds.land_versions(spark, inbox, table, checkpoint)  # nothing new: no repeats
    streamed = feeds.read_landed_versions(spark, table)
    expected = valid_versions(read_batches(spark, sf0001))
    assert first <= streamed.count()
    assert _collect_sorted(streamed) == _collect_sorted(expected)
    landed_rows = spark.read.parquet(table).count()
    assert landed_rows == read_batches(spark, sf0001).count()


def test_hourly_counts_equal_batch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="hourly-")
    inbox = os.path.join(scratch, "inbox")
    _split_feed(spark, sf0001, inbox, 3)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    feeds.land_hourly_counts(spark, os.path.join(inbox, "*"), table, checkpoint, max_files_per_trigger=1)
    feeds.land_hourly_counts(spark, os.path.join(inbox, "*"), table, checkpoint)
    got = _collect_sorted(feeds.hourly_counts(spark, table))
    raw = read_batches(spark, sf0001)
    done = F.lower(F.trim(F.col("status"), F.lit(" "))).startswith("concl")
    want = _collect_sorted(
        raw.groupBy(F.window("recebido_em", "1 hour").start.alias("h")).agg(
            F.count(F.lit(1)), F.count_distinct("ordem_id"), F.count_if(F.coalesce(done, F.lit(False)))
        )
    )
    assert got == want


def test_merge_keeps_latest_valid_version_and_is_idempotent(spark, sf0001):
    from torque import jobs

    base = jobs.orders(spark, sf0001)
    versions = valid_versions(read_batches(spark, sf0001))
    merged = batches.merge_versions(base, versions)
    again = batches.merge_versions(
        merged.drop("origem", "recebido_em"), versions.unionByName(versions)
    )
    ids = base.select("ordem_id").unionByName(versions.select("ordem_id")).distinct().count()
    assert merged.count() == ids
    assert _collect_sorted(merged.filter("origem = 'lote'").drop("origem")) == _collect_sorted(
        latest_versions(versions).select(*merged.drop("origem").columns)
    )
    assert _collect_sorted(again.drop("origem", "recebido_em")) == _collect_sorted(
        merged.drop("origem", "recebido_em")
    )


def test_incremental_monthly_refresh_equals_full(spark, sf0001):
    from torque import jobs
    from torque.plans import reports

    base = jobs.orders(spark, sf0001)
    versions = valid_versions(read_batches(spark, sf0001))
    merged = batches.merge_versions(base, versions)
    incremental = batches.refresh_monthly_revenue(
        reports.monthly_revenue(base), merged, batches.touched_months(base, versions)
    ).collect()
    assert incremental == reports.monthly_revenue(merged).collect()


def test_live_kpis_count_each_order_once(spark, sf0001):
    current = latest_versions(valid_versions(read_batches(spark, sf0001)))
    row = dashboard.live_kpis(current).first()
    assert row.ordens == current.select("ordem_id").distinct().count()
    assert row.ordens_concluidas <= row.ordens
