"""Merging re-sent order versions into processed orders.

Each order ends up with its valid version that arrived last, or its base
row when no valid version exists. The merge is a union followed by one
keyed window with a partial limit, so an order re-sent many times costs one
row per task before the shuffle. Replaying the same versions, in any order
or split, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import percent
from torque.operators.dedup import keep_first
from torque.plans import cleaning, reports
from torque.sources.schemas import ARRIVAL_COLUMN
from torque.streaming.versions import utc_date

MERGED_COLUMNS = (*cleaning.CLEAN_ORDER_COLUMNS, "origem", ARRIVAL_COLUMN)


def merge_versions(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Latest valid version per order, else the base row.

    ``base`` holds cleaned orders, or the result of an earlier merge, whose rows keep
    their arrival time, so an older version never replaces a newer one that is no
    longer in the feed. ``versions`` holds valid cleaned versions with ``recebido_em``.
    Ids compare exactly.
    """
    merged_before = ARRIVAL_COLUMN in base.columns
    base_rows = base.select(*MERGED_COLUMNS) if merged_before else base.select(
        *cleaning.CLEAN_ORDER_COLUMNS,
        F.lit("base").alias("origem"),
        F.lit(None).cast("timestamp").alias(ARRIVAL_COLUMN),
    )
    batch_rows = versions.select(
        *cleaning.CLEAN_ORDER_COLUMNS, F.lit("lote").alias("origem"), F.col(ARRIVAL_COLUMN)
    )
    candidates = base_rows.unionByName(batch_rows)
    # Versions before the base row; among versions the latest arrival first.
    return keep_first(
        candidates,
        ["ordem_id"],
        [F.col("origem").desc(), F.col(ARRIVAL_COLUMN).desc()],
        cleaning.CLEAN_ORDER_COLUMNS[1:],
    ).select(*MERGED_COLUMNS)


def touched_months(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Check-in months whose rows a merge can change: months of the new
    versions and months of the base rows they replace."""
    ids = versions.select("ordem_id").distinct()
    replaced = base.join(ids, "ordem_id", "left_semi").select("ano", "mes")
    return versions.select("ano", "mes").unionByName(replaced).distinct()


def refresh_monthly_revenue(
    previous_report: DataFrame, merged: DataFrame, months: DataFrame
) -> DataFrame:
    """Monthly revenue after a merge, recomputing only ``months``.

    Rows of untouched months come from ``previous_report``; touched months
    are recomputed from the merged orders. The result equals a full
    recompute over the merged orders. ``months`` is bounded by the calendar
    span, so it is broadcast.
    """
    touched = F.broadcast(months)
    kept = previous_report.join(touched, ["ano", "mes"], "left_anti")
    fresh = reports.monthly_revenue(merged.join(touched, ["ano", "mes"], "left_semi"))
    return kept.unionByName(fresh).orderBy("ano", "mes")


def late_arrival_report(versions: DataFrame, limite_dias: int = 30) -> DataFrame:
    """Versions per check-in month, how many arrived more than ``limite_dias``
    days after check-out, and the largest delay."""
    delay = F.datediff(utc_date(ARRIVAL_COLUMN), F.col("data_saida"))
    out = versions.withColumn("__delay", delay).groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("versoes"),
        F.count_if(F.col("__delay") > limite_dias).alias("atrasadas"),
        F.max("__delay").alias("atraso_max_dias"),
    )
    return out.select(
        "ano", "mes", "versoes", "atrasadas",
        F.col("atraso_max_dias").cast("int"),
        percent(F.col("atrasadas"), F.col("versoes")).alias("pct_atrasadas"),
    )


def order_version_history(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Every state an order has had, with the time from and until which it was valid.

    An order starts with its base row, if any, followed by its versions by
    arrival. Neighbouring equal states are one period; the last has no end.
    """
    columns = cleaning.CLEAN_ORDER_COLUMNS
    states = base.select(*columns, F.lit(None).cast("timestamp").alias("valido_de"), F.lit(0).alias("__sent"))
    sent = versions.select(*columns, F.col(ARRIVAL_COLUMN).alias("valido_de"), F.lit(1).alias("__sent"))
    in_order = Window.partitionBy("ordem_id").orderBy("__sent", F.col("valido_de").asc_nulls_first())
    state = F.struct(*columns)
    periods = (
        states.unionByName(sent)
        .withColumn("__same", F.lag(state).over(in_order).eqNullSafe(state))
        .filter("not __same")
    )
    return periods.select(
        *columns,
        F.row_number().over(in_order).alias("versao"),
        "valido_de",
        F.lead("valido_de").over(in_order).alias("valido_ate"),
    )
