"""Versions of a whole lake: several tables that become visible together.

Publishing writes the new tables first and then one small manifest with the folder of
every table. Readers start from a manifest, so they see either all tables of a version
or none of it; tables written by a run that stopped before its manifest are never read.
A table that didn't change keeps its folder from the version before, so publishing costs
what changed. One run publishes to a lake at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from torque.sources.lake import committed_versions, new_version

_MANIFEST = "versao int, tabela string, pasta string"


@dataclass(frozen=True)
class Snapshot:
    """One published version; all tables read through it belong together."""

    spark: SparkSession
    version: int
    folders: Mapping[str, str]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[name])


def snapshots(spark: SparkSession, lake: str) -> dict[int, Snapshot]:
    """Every complete version of the lake by number; empty for a new lake."""
    manifests = committed_versions(spark, f"{lake}/manifests")
    if not manifests:
        return {}
    found: dict[int, dict[str, str]] = {}
    for row in spark.read.schema(_MANIFEST).parquet(*manifests).collect():
        found.setdefault(row.versao, {})[row.tabela] = row.pasta
    return {version: Snapshot(spark, version, folders) for version, folders in sorted(found.items())}


def open_snapshot(spark: SparkSession, lake: str, version: int | None = None) -> Snapshot:
    """The named version, or the newest; it stays the same whatever is published later."""
    known = snapshots(spark, lake)
    if not known or (version is not None and version not in known):
        raise FileNotFoundError(f"no version {version or ''} of a lake at {lake}")
    return known[version if version is not None else max(known)]


def publish_snapshot(spark: SparkSession, lake: str, tables: Mapping[str, DataFrame]) -> Snapshot:
    """Publish ``tables`` as the lake's next version, with the other tables of the version before."""
    known = snapshots(spark, lake)
    last = known[max(known)] if known else Snapshot(spark, 0, {})
    folders = dict(last.folders)
    for name, rows in tables.items():
        folders[name] = new_version(f"{lake}/tables/{name}")
        rows.write.parquet(folders[name])
    rows = [(last.version + 1, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.parquet(new_version(f"{lake}/manifests"))
    return Snapshot(spark, last.version + 1, folders)
