"""Keeping the processed orders up to date with full exports by cleaning only what changed.

Each order's raw rows are reduced to a fingerprint, without parsing them. Orders whose
fingerprint differs from the last export's are cleaned and merged by key; all others are
carried over as they are. Exact repeats and the order of rows don't change a fingerprint.

The new orders are written before the new fingerprints. If a run stops in between, the
next one compares with the old fingerprints, cleans the same orders again and ends up
with the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torque.plans.cleaning import CLEAN_ORDER_COLUMNS, clean_orders
from torque.sources.lake import committed_versions, read_table, write_table
from torque.sources.schemas import ORDER_COLUMNS

ADDED, CHANGED, REMOVED = "incluida", "alterada", "excluida"
CHANGE_COLUMNS = (*CLEAN_ORDER_COLUMNS, "mudanca")


def order_fingerprints(raw: DataFrame) -> DataFrame:
    """``ordem_id, linhas, impressao``: two orders with the same different rows have equal ones.

    Every row counts by the first 124 bits of its SHA-256, so neither the number of an
    order's rows nor their length changes what is kept for it.
    """
    text = F.to_json(F.struct(*ORDER_COLUMNS), {"ignoreNullFields": "false"})
    digest = F.sha2(text, 256)
    halves = [F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)") for start in (1, 16)]
    rows = raw.where("ordem_id is not null").select("ordem_id", *[h.alias(f"h{i}") for i, h in enumerate(halves)])
    return rows.distinct().groupBy("ordem_id").agg(
        F.count("*").alias("linhas"), F.array(F.sum("h0"), F.sum("h1")).alias("impressao")
    )


def _same(columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns])


def _states(old: DataFrame, new: DataFrame, touched: DataFrame) -> DataFrame:
    """Every order of the processed orders ``old``, brought up to date, with ``mudanca``.

    ``new`` holds the valid orders among the ids ``touched``. Orders that are gone keep
    their old values; ``mudanca`` is NULL where nothing changed.
    """
    update = touched.join(new.withColumn("__valid", F.lit(True)), "ordem_id", "left").withColumn("__touched", F.lit(True))
    both = update.alias("new").join(old.alias("old"), F.col("new.ordem_id") == F.col("old.ordem_id"), "full")
    valid, known = F.col("__valid").isNotNull(), F.col("old.ordem_id").isNotNull()
    kind = (
        F.when(F.col("__touched").isNull(), None).when(~valid, REMOVED).when(~known, ADDED)
        .when(~_same(CLEAN_ORDER_COLUMNS), CHANGED)
    )
    values = [F.when(valid, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in CLEAN_ORDER_COLUMNS]
    return both.where(valid | known).select(*values, kind.alias("mudanca"))


def refresh_orders(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Bring the processed orders in ``folder`` to the state of the full export ``raw``.

    Returns the orders that were added, changed or removed: added and changed ones with
    their new values, removed ones with their old values. The first export of a folder
    adds all its valid orders. An export without changes writes no orders.

    ``raw`` is read twice, for the fingerprints and for the orders to clean. The compared
    fingerprints and the states of the orders are stored, as each is needed twice.
    """
    orders_at, prints_at, compared_at, states_at = (
        f"{folder}/{name}" for name in ("ordens", "impressoes", "comparadas", "estados")
    )
    prints = order_fingerprints(raw)
    if not committed_versions(spark, prints_at):
        write_table(clean_orders(raw), orders_at)
        write_table(prints, prints_at)
        return read_table(spark, orders_at).withColumn("mudanca", F.lit(ADDED))
    old = read_table(spark, orders_at)
    both = prints.alias("new").join(read_table(spark, prints_at).alias("old"), "ordem_id", "full")
    same = F.col("new.linhas").eqNullSafe(F.col("old.linhas")) & F.col("new.impressao").eqNullSafe(F.col("old.impressao"))
    write_table(both.select("ordem_id", "new.linhas", "new.impressao", (~same).alias("difere")), compared_at)
    compared = read_table(spark, compared_at)
    touched = compared.where("difere").select("ordem_id")
    if touched.isEmpty():
        return old.limit(0).withColumn("mudanca", F.lit(None).cast("string"))
    write_table(_states(old, clean_orders(raw.join(touched, "ordem_id", "left_semi")), touched), states_at)
    states = read_table(spark, states_at)
    write_table(states.where(~F.col("mudanca").eqNullSafe(REMOVED)).drop("mudanca"), orders_at)
    write_table(compared.where("linhas is not null").drop("difere"), prints_at)
    return states.where("mudanca is not null")
