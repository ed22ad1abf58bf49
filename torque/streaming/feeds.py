"""Structured Streaming over the re-sent order feed.

The feed is a folder (or file) of Parquet rows read with a declared schema.
Two streaming jobs consume it:

* ``land_versions`` appends every version, cast but not yet resolved, to a
  Parquet table through Spark's file sink. The sink's commit log and the
  query checkpoint make the append exactly-once: a restart after a stop
  resumes at the first unprocessed file and never lands a row twice.
  Resolution and validation happen when the table is read, so the result
  never depends on how rows were split into micro-batches, and no state
  grows in the stream (late versions are never dropped).

* ``land_hourly_counts`` pre-aggregates each micro-batch to one row per
  (hour, order) with its row and completion counts, written under a folder
  named after the batch id. Re-running a batch after a failure adds a version
  to its folder, and readers take one version a batch, so no row counts twice. The exact hourly totals,
  including distinct orders, are a small aggregation over these partials.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.functions.parsing import ascii_trim
from torque.functions.status import COMPLETED_PREFIX
from torque.sources.lake import committed_versions, file_states, new_version, read_table, work_root, write_table
from torque.sources.schemas import ARRIVAL_COLUMN, ORDER_COLUMNS, batch_schema
from torque.streaming.versions import cast_versions, resolve_versions

HOUR = "1 hour"


def feed_folder(spark: SparkSession, source: str, purpose: str) -> str:
    """The folder for a feed's sink and checkpoint under the shared working folder.

    A rerun on the same feed, or on one that has gained files, resumes where it
    stopped. When a file that was already read has changed or gone, the feed was
    replaced, and a new folder starts it from the beginning.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = f"{work_root(spark)}/streams/{purpose}-{digest}"
    files = file_states(spark, source)
    try:
        known = read_table(spark, f"{base}/files").collect()
    except FileNotFoundError:
        known = []
    same = bool(known) and {(r.path, r.length, r.modified) for r in known} <= set(files)
    run = known[0].run if same else uuid.uuid4().hex
    if not same or len(files) > len(known):
        seen = spark.createDataFrame([(*f, run) for f in files], "path string, length long, modified long, run string")
        write_table(seen.coalesce(1), f"{base}/files")
    return f"{base}/{run}"


def read_feed(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """The re-sent order feed as a stream with a declared schema.

    ``source`` is the folder the feed's files arrive in; ``file_pattern``
    optionally restricts which file names in it belong to the feed.
    """
    reader = spark.readStream.schema(batch_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    # Written as a pattern, the path may name a single file as well as a folder.
    df = reader.parquet(source if source.endswith("*") else f"{source[:-1]}[{source[-1]}]")
    return df.select(*[F.col(c) for c in ORDER_COLUMNS], F.col(ARRIVAL_COLUMN))


def _run(writer, wait: bool):
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def land_versions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    wait: bool = True,
):
    """Stream every version of the feed, cast, into the Parquet table ``table``."""
    stream = cast_versions(read_feed(spark, source, max_files_per_trigger, file_pattern))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return _run(writer, wait)


def read_landed_versions(spark: SparkSession, table: str) -> DataFrame:
    """Valid cleaned versions from a landed table (committed files only)."""
    return resolve_versions(spark.read.parquet(table))


def _hourly_partials(stream: DataFrame) -> DataFrame:
    done = F.coalesce(
        F.lower(ascii_trim(F.col("status"))).startswith(COMPLETED_PREFIX), F.lit(False)
    )
    return stream.select(
        F.window(F.col(ARRIVAL_COLUMN), HOUR).start.alias("inicio_janela"),
        "ordem_id",
        done.cast("long").alias("concluida"),
    )


def land_hourly_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    wait: bool = True,
):
    """Stream per-batch (hour, order) partial counts into ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = (
            _hourly_partials(batch)
            .groupBy("inicio_janela", "ordem_id")
            .agg(F.count(F.lit(1)).alias("linhas"), F.sum("concluida").alias("concluidas"))
        )
        partial.write.parquet(new_version(f"{table}/batch={batch_id:012d}"))

    writer = (
        read_feed(spark, source, max_files_per_trigger, file_pattern)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _run(writer, wait)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Exact per-hour totals from the landed partials."""
    versions = committed_versions(spark, f"{table}/batch=*")
    newest = {version.rsplit("/", 1)[0]: version for version in versions}
    partials = spark.read.parquet(*newest.values())
    return partials.groupBy("inicio_janela").agg(
        F.sum("linhas").cast("long").alias("linhas"),
        F.count_distinct("ordem_id").alias("ordens_distintas"),
        F.sum("concluidas").cast("long").alias("concluidas"),
    )
