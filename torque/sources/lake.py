"""Reading and writing the lake: raw exports, processed tables and reports.

Processed tables are written as immutable versions: each write goes to a new
``version-<n>`` folder and becomes visible only once Spark has committed it
(its ``_SUCCESS`` marker exists). Readers pick the newest committed version,
so a reader never sees a half-written table, and a job that dies halfway
leaves the previous version in place. Older versions are kept; pruning them
is left to the lake's retention policy.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from torque.sources.schemas import (
    ARRIVAL_COLUMN,
    BATCH_TABLE,
    RAW_COLUMNS,
)

VERSION_PREFIX = "version-"


# -- shared working folder -------------------------------------------------

def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set, a session with a ``local`` master gets a private
    folder, registered as its checkpoint folder; any other session is refused,
    since its executors would not share such a folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="torque-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


# -- raw exports -----------------------------------------------------------

def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A raw export as text columns, selected by name in file order.

    ``fmt`` is ``parquet`` (``<dir>/<table>.parquet``) or ``csv`` (a folder
    ``<dir>/<table>`` of CSV files with a header, or of versions landed by
    ``write_raw_csv``, of which the newest counts). CSV values may hold quoted
    line breaks, so each CSV file is read whole by one task; exports should
    land as many files (as ``write_raw_csv`` does) to keep reads parallel.
    """
    columns = RAW_COLUMNS[table]
    if fmt == "csv":
        exports = committed_versions(spark, f"{source_dir}/{table}") or [f"{source_dir}/{table}"]
        df = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(exports[-1])
        )
    else:
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    return df.select([F.col(c).cast("string").alias(c) for c in columns])


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of the data files at ``path`` (a file or folder)."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    found = []
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def read_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-sent order versions as a batch: order text columns plus arrival time."""
    df = spark.read.parquet(f"{source_dir}/{BATCH_TABLE}.parquet")
    cols = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS["ordens"]]
    return df.select(*cols, F.col(ARRIVAL_COLUMN).cast("timestamp").alias(ARRIVAL_COLUMN))


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Land a raw export as UTF-8 CSV with a header, keeping padding in values.

    Each export is a new version under ``path``; earlier ones stay.
    """
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(new_version(path))
    )


# -- processed tables (versioned) -----------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, jvm = _fs(spark, path)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION_PREFIX}*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def new_version(path: str) -> str:
    """A folder for the next version of what lies at ``path``; later ones sort last."""
    return f"{path}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new committed version of the table at ``path``.

    Returns the number of rows written, read back from the committed
    files' Parquet footers (no data pages are scanned).
    """
    version = new_version(path)
    df.write.mode("errorifexists").parquet(version)
    return df.sparkSession.read.parquet(version).count()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of a table at {path}")
    return spark.read.parquet(versions[-1])


# -- reports ---------------------------------------------------------------

def write_single_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` in its order as one UTF-8 CSV file with a header.

    The file is a new version under ``path``, which replaces the earlier ones
    for all readers.

    Returns the number of data rows written, counted from the written file
    (a report is small; the report's own plan is not run twice).
    """
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(new_version(path))
    )
    return read_report(df.sparkSession, path, df.schema).count()


def read_report(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed report file at ``path``; types are inferred without ``schema``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed report at {path}")
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(versions[-1])


def register_views(
    spark: SparkSession, processed_dir: str, results_dir: str | None = None
) -> list[str]:
    """Make the lake queryable by name with ``spark.sql``.

    Each processed table (newest committed version) under ``processed_dir``
    becomes a temporary view under its table name; each report folder under
    ``results_dir`` becomes a view under its folder name. Returns the names
    registered.
    """
    names = []
    for table in RAW_COLUMNS:
        if committed_versions(spark, f"{processed_dir}/{table}"):
            read_table(spark, f"{processed_dir}/{table}").createOrReplaceTempView(table)
            names.append(table)
    if results_dir:
        fs, jvm = _fs(spark, results_dir)
        root = jvm.org.apache.hadoop.fs.Path(results_dir)
        if fs.exists(root):
            for status in fs.listStatus(root):
                name, path = status.getPath().getName(), status.getPath().toString()
                if committed_versions(spark, path):
                    read_report(spark, path).createOrReplaceTempView(name)
                    names.append(name)
    return names
