"""Re-sent order versions: casting, resolution and validation.

A version is one row of the re-sent feed, identified by (ordem_id,
recebido_em). Exact repeats collapse; versions that share the identity but
differ elsewhere keep the first by the other columns in file order after
casting, ascending, NULLs last. The survivor is then validated and extended
exactly like a cleaned order, and kept only when valid, however late it
arrived.

Resolution is a keyed window with a partial limit ahead of the shuffle, so
the result does not depend on how rows were split into batches or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.operators.dedup import keep_first
from torque.plans import cleaning
from torque.sources.schemas import ARRIVAL_COLUMN, ORDER_COLUMNS

VERSION_COLUMNS = (*cleaning.CLEAN_ORDER_COLUMNS, ARRIVAL_COLUMN)


def cast_versions(raw_versions: DataFrame) -> DataFrame:
    """Stateless per-row step: typed columns next to the raw text they came from.

    Safe to run on a stream; it keeps the raw text of cast columns so that
    resolution can break ties deterministically later.
    """
    casts = cleaning.order_casts()
    return raw_versions.select(
        *[F.col(c) for c in ORDER_COLUMNS],
        F.col(ARRIVAL_COLUMN),
        *[F.col(c).alias(f"__raw_{c}") for c in casts],
    ).withColumns(casts)


def resolve_versions(cast: DataFrame) -> DataFrame:
    """Valid cleaned versions, one per (ordem_id, recebido_em)."""
    others = [c for c in ORDER_COLUMNS if c != "ordem_id"]
    survivors = keep_first(
        cast.filter(F.col("ordem_id").isNotNull()),
        ["ordem_id", ARRIVAL_COLUMN],
        others,
        cleaning.order_tie_breakers(),
    )
    return (
        survivors.filter(cleaning.order_is_valid())
        .withColumns(cleaning.order_derived())
        .select(*VERSION_COLUMNS)
    )


def valid_versions(raw_versions: DataFrame) -> DataFrame:
    """Batch form: valid cleaned versions straight from the raw feed."""
    return resolve_versions(cast_versions(raw_versions))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per order, its valid version with the greatest arrival time."""
    return keep_first(versions, ["ordem_id"], [F.col(ARRIVAL_COLUMN).desc()])


def utc_date(ts_column: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_column)) / 86400).cast("int"))
