"""Approximate analytics that stay cheap at very large scale, and sampling.

Distinct customers use HyperLogLog++ (``approx_count_distinct``), quantiles
use Greenwald-Khanna summaries (``percentile_approx``), frequent parts use
Misra-Gries summaries. All three are mergeable, so Spark computes them with
a partial aggregation per task and a small final merge. The sample uses a
hash of (seed, order id), so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torque.functions.status import completed_exact
from torque.operators.heavy_hitters import frequent_items


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Completed orders (exact) and distinct customers (HLL, relative standard
    deviation ``rsd``) per check-in month."""
    return _completed(orders).groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("total_ordens"),
        F.approx_count_distinct("cliente_id", rsd).alias("clientes_aprox"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of completed order value per service,
    with rank error at most n / ``accuracy``."""
    q = F.percentile_approx("valor_total", [0.5, 0.9, 0.99], accuracy)
    out = _completed(orders).groupBy("servico").agg(
        F.count(F.lit(1)).alias("total_ordens"), q.alias("q")
    )
    return out.select(
        "servico",
        "total_ordens",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_parts(orders: DataFrame, fracao: float = 0.005, eps: float = 0.001) -> DataFrame:
    """Parts used on more than ``fracao`` of the orders that name a part, with
    use counts that undercount by at most ``eps`` of those orders."""
    named = orders.filter(F.col("peca_utilizada").isNotNull()).select("peca_utilizada")
    summary, n = frequent_items(named, "peca_utilizada", eps)
    threshold = (fracao - eps) * n
    return summary.filter(F.col("count") >= F.lit(threshold)).select(
        F.col("item").alias("peca_utilizada"), F.col("count").alias("uso_aprox")
    )


def sample_unit(seed: int, key: str):
    """A uniform number in [0, 1) from a hash of the seed and the key."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_order_sample(orders: DataFrame, fracao: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order included independently with probability ``fracao``; the same
    fraction therefore applies within every status."""
    return orders.filter(sample_unit(seed, "ordem_id") < F.lit(fracao)).select(
        "ordem_id", "cliente_id", "mecanico", "servico", "valor_total", "data_entrada", "status"
    )
