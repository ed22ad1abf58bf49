"""Declared schemas of the raw exports and their keys.

Raw exports are read as text by column name, never with inferred types, so
leading zeros, padding and odd values reach the cleaners unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_COLUMNS = (
    "cliente_id", "nome", "cpf", "telefone", "email", "cidade", "estado",
    "marca_veiculo", "modelo_veiculo", "ano_veiculo", "placa", "data_cadastro",
)
PART_COLUMNS = (
    "peca_id", "nome", "categoria", "fornecedor", "preco_custo", "preco_venda",
    "estoque_atual",
)
ORDER_COLUMNS = (
    "ordem_id", "cliente_id", "mecanico", "servico", "valor_servico",
    "peca_utilizada", "valor_peca", "data_entrada", "data_saida", "status",
    "pagamento",
)
STOCK_COLUMNS = (
    "mov_id", "peca_id", "tipo", "quantidade", "fornecedor", "data", "responsavel",
)

RAW_COLUMNS = {
    "clientes": CUSTOMER_COLUMNS,
    "pecas": PART_COLUMNS,
    "ordens": ORDER_COLUMNS,
    "estoque": STOCK_COLUMNS,
}

KEYS = {
    "clientes": "cliente_id",
    "pecas": "peca_id",
    "ordens": "ordem_id",
    "estoque": "mov_id",
}

RAW_TABLES = tuple(RAW_COLUMNS)

BATCH_TABLE = "ordens_lotes"
ARRIVAL_COLUMN = "recebido_em"


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_schema(table: str) -> T.StructType:
    return text_schema(RAW_COLUMNS[table])


def batch_schema() -> T.StructType:
    """Re-sent orders: the order columns as text plus the arrival instant."""
    return T.StructType(
        list(raw_schema("ordens").fields)
        + [T.StructField(ARRIVAL_COLUMN, T.TimestampType(), True)]
    )
