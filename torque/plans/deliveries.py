"""Where parts come from: the last delivery before an order, and the delivery of each unit taken out.

Both questions are about order in time. Rows are first reduced to one per part and day,
whose number the calendar limits, and running values are taken over those; a part that
holds a large share of all movements is then handled day by day, or by ranges of units,
in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNITS = 100_000


def order_part_suppliers(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """The part's last delivery on or before check-in, for every order that names a part.

    Of several deliveries on that day the one with the greatest id counts. Orders of a
    part without a delivery by then have NULLs.
    """
    named = orders.where("peca_utilizada is not null").select("ordem_id", "peca_utilizada", "data_entrada")
    delivered = stock.where("quantidade_signed > 0 and data is not null and fornecedor is not null")
    by_day = delivered.groupBy(F.col("peca_id").alias("peca_utilizada"), F.col("data").alias("data_entrada")).agg(
        F.max(F.struct("mov_id", "fornecedor", F.col("data").alias("data_entrega"))).alias("entrega")
    )
    days = named.select("peca_utilizada", "data_entrada").distinct().join(by_day, ["peca_utilizada", "data_entrada"], "full")
    so_far = Window.partitionBy("peca_utilizada").orderBy("data_entrada").rowsBetween(Window.unboundedPreceding, 0)
    known = days.withColumn("entrega", F.last("entrega", ignorenulls=True).over(so_far))
    return named.join(known, ["peca_utilizada", "data_entrada"], "left").select(
        "ordem_id", "peca_utilizada", "data_entrada", "entrega.mov_id", "entrega.fornecedor", "entrega.data_entrega",
        F.datediff("data_entrada", "entrega.data_entrega").alias("dias_em_estoque"),
    )


def _running_by_day(stock: DataFrame) -> DataFrame:
    """Units in and out of each part before each day, and the units missed by then.

    Withdrawals miss what exceeds all deliveries so far, less what was missed before.
    Within a day deliveries come first, so the day's end shows the most that was missing.
    """
    units = lambda sign: F.coalesce(F.sum(F.when(F.col("units") * sign > 0, F.abs("units"))), F.lit(0).cast("long"))
    daily = stock.groupBy("peca_id", "data").agg(units(1).alias("in"), units(-1).alias("out"))
    before = Window.partitionBy("peca_id").orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    running = daily.select(
        "*", F.coalesce(F.sum("in").over(before), none).alias("in_before"), F.coalesce(F.sum("out").over(before), none).alias("out_before")
    )
    lacking = F.col("out_before") + F.col("out") - F.col("in_before") - F.col("in")
    return running.withColumn("lacking", lacking).select(
        "peca_id", "data", "in_before", "out_before", (F.col("in_before") + F.col("in")).alias("in_after"),
        F.greatest(none, F.coalesce(F.max("lacking").over(before), none)).alias("missed_before"),
    )


def _in_ranges(rows: DataFrame, side: str, width: int) -> DataFrame:
    """Stretches ``start`` to ``end`` of a part's units, cut where a range of ``width`` units ends."""
    last = F.floor((F.col("end") - 1) / width)
    cut = rows.withColumn("range", F.explode(F.sequence(F.floor(F.col("start") / width), last)))
    return cut.select(
        "peca_id", "range", F.least("end", (F.col("range") + 1) * width).alias("end"),
        *[(F.struct("mov_id", "data", "fornecedor") if s == side else F.lit(None)).alias(s) for s in ("entrada", "saida")],
    )


def trace_stock_deliveries(stock: DataFrame, width: int = UNITS) -> DataFrame:
    """The deliveries that each withdrawal takes its units from, first in, first out.

    Units that find no delivery are a row of their own with NULLs; later deliveries
    don't make up for them. Movements without a date are left out.
    """
    moved = stock.where("data is not null").select(
        "peca_id", "data", "mov_id", "fornecedor", F.col("quantidade_signed").cast("long").alias("units")
    )
    rows = moved.join(_running_by_day(moved), ["peca_id", "data"]).withColumn("incoming", F.col("units") > 0)
    that_day = Window.partitionBy("peca_id", "data", "incoming").orderBy("mov_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("so_far", F.sum(F.abs("units")).over(that_day))
    end = F.col("in_before") + F.col("so_far")
    incoming = rows.where("incoming").withColumn("end", end).withColumn("start", end - F.col("units"))

    def served(out: Column) -> Column:
        return out - F.greatest("missed_before", out - F.col("in_after"))

    out = F.col("out_before") + F.col("so_far")
    outgoing = rows.where("not incoming").withColumn("end", served(out)).withColumn("start", served(out + F.col("units")))
    short = outgoing.withColumn("unidades", -F.col("units") - F.col("end") + F.col("start")).where("unidades > 0")

    ends = _in_ranges(incoming, "entrada", width).unionByName(
        _in_ranges(outgoing.where("end > start"), "saida", width), allowMissingColumns=True
    )
    # From the last unit back, so that each row only adds itself to what the row before it knew.
    from_last = Window.partitionBy("peca_id", "range").orderBy(F.col("end").desc())
    so_far = from_last.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        "peca_id", F.last("entrada", ignorenulls=True).over(so_far).alias("entrada"),
        F.last("saida", ignorenulls=True).over(so_far).alias("saida"),
        (F.col("end") - F.coalesce(F.lead("end").over(from_last), F.col("range") * width)).alias("units"),
    )
    traced = pieces.where("units > 0 and saida is not null").groupBy("peca_id", "saida", "entrada").agg(
        F.sum("units").cast("long").alias("unidades")
    )
    columns = ["peca_id", "mov_saida", "data_saida", "mov_entrada", "data_entrega", "fornecedor", "unidades"]
    found = traced.select("peca_id", "saida.mov_id", "saida.data", "entrada.mov_id", "entrada.data", "entrada.fornecedor", "unidades")
    nothing = [F.lit(None).cast(t) for t in ("string", "date", "string")]
    return found.toDF(*columns).unionByName(short.select("peca_id", "mov_id", "data", *nothing, "unidades").toDF(*columns))
