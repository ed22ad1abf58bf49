"""Cleaners: raw export rows to typed, validated processed rows.

Each cleaner follows the same steps, in this order, because the order
decides which rows survive:

1. cast the text columns to their types (unparseable values become NULL);
2. keep one row per key: the first by the other columns in file order after
   casting, ascending, NULLs last (a key whose survivor later fails a rule
   disappears, even if another copy was valid);
3. drop rows that break a rule;
4. tidy text and add derived columns.

All steps are built-in expressions plus one keyed window, so a cleaner is a
single shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.functions.exact import round_decimal_ratio, round_half_away, to_exact
from torque.functions.parsing import (
    ascii_trim,
    initcap_on_spaces,
    parse_double,
    parse_iso_date,
    parse_whole_number,
)
from torque.functions.status import STOCK_OUT
from torque.operators.dedup import keep_first
from torque.sources.schemas import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PART_COLUMNS,
    STOCK_COLUMNS,
)

# Vehicle model years accepted by the customer cleaner (inclusive).
MIN_VEHICLE_YEAR = 1990
MAX_VEHICLE_YEAR = 2025


def _cast_and_dedup(
    raw: DataFrame, columns, key: str, casts: dict[str, Column], tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Cast ``casts`` in place, then keep the first row per key.

    Copies that are equal after casting give the same row, so their raw text is not
    carried along, except for what ``tie_breakers`` name.
    """
    df = raw.select(
        *[F.col(c) for c in columns],
        *[F.col(c).alias(f"__raw_{c}") for c in casts],
    ).withColumns(casts)
    others = [c for c in columns if c != key]
    return keep_first(df, [key], others, tie_breakers).select(*columns)


# -- customers -------------------------------------------------------------

def customer_casts() -> dict[str, Column]:
    return {
        "ano_veiculo": parse_whole_number(F.col("ano_veiculo")),
        "data_cadastro": parse_iso_date(F.col("data_cadastro")),
    }


def customer_is_valid() -> Column:
    return (
        F.col("cliente_id").isNotNull()
        & F.col("nome").isNotNull()
        & F.col("ano_veiculo").between(MIN_VEHICLE_YEAR, MAX_VEHICLE_YEAR)
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One typed, tidied row per valid customer id.

    Names and states are upper-cased, cities title-cased on spaces, and all
    three lose leading and trailing ASCII spaces; ids are left as they are.
    """
    df = _cast_and_dedup(raw, CUSTOMER_COLUMNS, "cliente_id", customer_casts())
    return (
        df.filter(customer_is_valid())
        .withColumns(
            {
                "nome": ascii_trim(F.upper("nome")),
                "estado": ascii_trim(F.upper("estado")),
                "cidade": ascii_trim(initcap_on_spaces(F.col("cidade"))),
            }
        )
        .select(*CUSTOMER_COLUMNS)
    )


# -- parts -----------------------------------------------------------------

def part_casts() -> dict[str, Column]:
    return {
        "preco_custo": parse_double(F.col("preco_custo")),
        "preco_venda": parse_double(F.col("preco_venda")),
        "estoque_atual": parse_whole_number(F.col("estoque_atual")),
    }


def part_is_valid() -> Column:
    cost, sale = F.col("preco_custo"), F.col("preco_venda")
    return F.col("peca_id").isNotNull() & (cost > 0) & (sale > 0) & (sale >= cost)


def markup_pct(cost: Column, sale: Column) -> Column:
    """Markup over cost in percent, exact, rounded half away from zero."""
    c, s = to_exact(cost), to_exact(sale)
    return round_decimal_ratio((s - c) * F.lit(100), c, 2)


def clean_parts(raw: DataFrame) -> DataFrame:
    """One typed row per sellable part with ``margem_pct``, its markup over cost."""
    df = _cast_and_dedup(raw, PART_COLUMNS, "peca_id", part_casts())
    return (
        df.filter(part_is_valid())
        .withColumns(
            {
                "nome": ascii_trim(F.col("nome")),
                "categoria": ascii_trim(F.col("categoria")),
                "margem_pct": markup_pct(F.col("preco_custo"), F.col("preco_venda")),
            }
        )
        .select(*PART_COLUMNS, "margem_pct")
    )


# -- orders ----------------------------------------------------------------

CLEAN_ORDER_COLUMNS = (*ORDER_COLUMNS, "valor_total", "dias_servico", "ano", "mes")


def order_casts() -> dict[str, Column]:
    return {
        "valor_servico": parse_double(F.col("valor_servico")),
        "valor_peca": parse_double(F.col("valor_peca")),
        "data_entrada": parse_iso_date(F.col("data_entrada")),
        "data_saida": parse_iso_date(F.col("data_saida")),
    }


def order_tie_breakers() -> list[Column]:
    """Part prices of 0 and -0 are equal but not the same; their raw text decides."""
    return [F.when(F.col("valor_peca") == 0, F.col("__raw_valor_peca")).asc_nulls_last()]


def order_is_valid() -> Column:
    entrada, saida = F.col("data_entrada"), F.col("data_saida")
    return (
        F.col("ordem_id").isNotNull()
        & F.col("cliente_id").isNotNull()
        & (F.col("valor_servico") > 0)
        & entrada.isNotNull()
        & saida.isNotNull()
        & (saida >= entrada)
    )


def order_derived() -> dict[str, Column]:
    """Tidied text and derived columns of a valid, cast order row."""
    total = to_exact(F.col("valor_servico")) + F.coalesce(
        to_exact(F.col("valor_peca")), F.lit(0).cast("decimal(38,10)")
    )
    return {
        "servico": ascii_trim(F.col("servico")),
        "status": ascii_trim(F.col("status")),
        "pagamento": ascii_trim(F.col("pagamento")),
        "valor_total": round_half_away(total, 2),
        "dias_servico": F.datediff(F.col("data_saida"), F.col("data_entrada")),
        "ano": F.year("data_entrada"),
        "mes": F.month("data_entrada"),
    }


def clean_orders(raw: DataFrame) -> DataFrame:
    """One typed row per valid order with total value, days in the shop and
    check-in year and month. Ids and mechanic names are not trimmed."""
    df = _cast_and_dedup(raw, ORDER_COLUMNS, "ordem_id", order_casts(), order_tie_breakers())
    return (
        df.filter(order_is_valid())
        .withColumns(order_derived())
        .select(*CLEAN_ORDER_COLUMNS)
    )


# -- stock -----------------------------------------------------------------

CLEAN_STOCK_COLUMNS = (*STOCK_COLUMNS, "quantidade_signed", "ano", "mes")


def stock_casts() -> dict[str, Column]:
    return {
        "quantidade": parse_whole_number(F.col("quantidade")),
        "data": parse_iso_date(F.col("data")),
    }


def stock_is_valid() -> Column:
    return (
        F.col("mov_id").isNotNull()
        & F.col("peca_id").isNotNull()
        & (F.col("quantidade") > 0)
    )


def clean_stock(raw: DataFrame) -> DataFrame:
    """One typed row per valid stock movement with a signed quantity.

    Only a type of exactly 'Saída' (after trimming) is outgoing; any other
    value, NULL included, counts as incoming. A bad date keeps the row with
    NULL date, year and month.
    """
    df = _cast_and_dedup(raw, STOCK_COLUMNS, "mov_id", stock_casts())
    tipo = ascii_trim(F.col("tipo"))
    return (
        df.filter(stock_is_valid())
        .withColumns(
            {
                "tipo": tipo,
                "quantidade_signed": F.when(tipo == F.lit(STOCK_OUT), -F.col("quantidade"))
                .otherwise(F.col("quantidade")),
                "ano": F.year("data"),
                "mes": F.month("data"),
            }
        )
        .select(*CLEAN_STOCK_COLUMNS)
    )


CLEANERS = {
    "clientes": clean_customers,
    "pecas": clean_parts,
    "ordens": clean_orders,
    "estoque": clean_stock,
}
