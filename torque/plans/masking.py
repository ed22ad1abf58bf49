"""Customers and orders without personal data, for analysts outside the shop.

Names of people are replaced by keyed codes (HMAC-SHA-256): equal ids have equal
codes, so the tables still join, and nobody can compute an id's code without the
secret. What is left of a customer is released only where enough others share it.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.operators.joins import spread_join

SHARED_COLUMNS = ("estado", "marca_veiculo", "ano_veiculo")


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in hex; NULL stays NULL.

    The secret travels inside the function, so query plans and event logs don't show it.
    """

    @F.pandas_udf("string")
    def code(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(secret, text.encode(), "sha256").hex(), na_action="ignore")

    return code(value)


def mask_customers(customers: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """One row per customer: its code, and state, make and model year where at
    least ``k`` customers share all three."""
    coded = customers.select(
        keyed_code(F.col("cliente_id"), secret).alias("codigo"), F.struct(*SHARED_COLUMNS).alias("profile")
    )
    common = coded.groupBy("profile").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    known = spread_join(coded, common, "profile", "codigo", "left")
    return known.select("codigo", *[F.when(F.col("n").isNotNull(), F.col(f"profile.{c}")).alias(c) for c in SHARED_COLUMNS])


def mask_orders(orders: DataFrame, secret: bytes) -> DataFrame:
    """``orders`` with codes for customers (``codigo``) and mechanics."""
    return orders.withColumns(
        {c: keyed_code(F.col(c), secret) for c in ("cliente_id", "mecanico")}
    ).withColumnRenamed("cliente_id", "codigo")
