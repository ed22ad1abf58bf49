"""Small raw tables built by the tests, with every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from torque.sources.schemas import RAW_COLUMNS, raw_schema


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts of column -> text (missing columns are NULL)."""
    columns = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, raw_schema(table))
