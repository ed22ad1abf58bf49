"""Revenue over time: month over month, year to date and a 30-day window.

Orders are first reduced to one row per check-in day or month. Calendars
(every month or day in a span, including empty ones) come from the span's
bounds with ``sequence``; their size is bounded by the calendar, not by the
data. The trailing 30-day sum is computed by letting each day contribute to
the 30 days it covers and aggregating, which keeps the work distributed
instead of running one unpartitioned window over all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import round_decimal_ratio, round_half_away, to_money
from torque.functions.status import completed_exact


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def _month_index():
    return F.col("ano") * 12 + F.col("mes") - 1


def month_over_month_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per calendar month with the previous month's revenue
    and the growth between them; months without orders show 0."""
    monthly = _completed(orders).groupBy(_month_index().alias("m")).agg(
        F.sum(to_money(F.col("valor_total"))).alias("rev")
    )
    calendar = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("m")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    filled = calendar.join(monthly, "m", "left").select(
        "m", F.coalesce("rev", zero).alias("rev")
    )
    previous = filled.select((F.col("m") + 1).alias("m"), F.col("rev").alias("prev"))
    out = filled.join(previous, "m", "left")
    return out.select(
        F.floor(F.col("m") / 12).cast("int").alias("ano"),
        (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("mes"),
        round_half_away(F.col("rev"), 2).alias("receita_total"),
        round_half_away(F.col("prev"), 2).alias("receita_mes_anterior"),
        round_decimal_ratio(
            (F.col("rev") - F.col("prev")) * F.lit(100), F.col("prev"), 2
        ).alias("crescimento_pct"),
    )


def year_to_date_revenue(orders: DataFrame) -> DataFrame:
    """Running completed revenue and order count within each calendar year."""
    monthly = _completed(orders).groupBy("ano", "mes").agg(
        F.sum(to_money(F.col("valor_total"))).alias("rev"),
        F.count(F.lit(1)).alias("n"),
    )
    ytd = Window.partitionBy("ano").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "ano",
        "mes",
        round_half_away(F.col("rev"), 2).alias("receita_mes"),
        round_half_away(F.sum("rev").over(ytd), 2).alias("receita_acumulada"),
        F.sum("n").over(ytd).alias("ordens_acumuladas"),
    )


def rolling_30_day_revenue(orders: DataFrame, dias: int = 30) -> DataFrame:
    """Completed revenue per check-in day and over the trailing ``dias`` days
    (the day and the ``dias - 1`` before it), every day in the span included."""
    daily = _completed(orders).groupBy(F.col("data_entrada").alias("dia")).agg(
        F.sum(to_money(F.col("valor_total"))).alias("rev"), F.count(F.lit(1)).alias("n")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("dia"), F.date_add(F.col("dia"), dias - 1))).alias("dia"),
        "rev",
        "n",
    )
    window_sums = spread.groupBy("dia").agg(
        F.sum("rev").alias("rev30"), F.sum("n").alias("n30")
    )
    calendar = daily.agg(F.min("dia").alias("lo"), F.max("dia").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("dia")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        calendar.join(daily, "dia", "left")
        .join(window_sums, "dia", "left")
        .select(
            "dia",
            round_half_away(F.coalesce("rev", zero), 2).alias("receita_dia"),
            round_half_away(F.coalesce("rev30", zero), 2).alias("receita_30d"),
            F.coalesce("n30", F.lit(0)).cast("long").alias("ordens_30d"),
        )
    )
