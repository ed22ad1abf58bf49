"""Data-quality reports over the raw exports and cleaned tables.

The raw exports are dirty on purpose; these jobs show how dirty, per table,
column and rule, and which rows the cleaners set aside and why. Repeated
raw rows are collapsed into (content, copies) before any keyed step, so a
key that repeats a huge number of times is handled with a partial
aggregation rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torque.functions.parsing import (
    parse_double,
    parse_iso_date,
    parse_whole_number,
)
from torque.operators.dedup import keep_first
from torque.operators.joins import spread_join
from torque.plans import cleaning
from torque.sources.schemas import KEYS, ORDER_COLUMNS, RAW_COLUMNS

# Intended type of each raw column that is not plain text.
DECIMAL_COLUMNS = {"preco_custo", "preco_venda", "valor_servico", "valor_peca"}
WHOLE_NUMBER_COLUMNS = {"ano_veiculo", "estoque_atual", "quantidade"}
DATE_COLUMNS = {"data_cadastro", "data_entrada", "data_saida", "data"}


def _invalid(column: str, value: Column) -> Column:
    """True for a non-NULL value that does not parse as the column's type."""
    if column in DECIMAL_COLUMNS:
        ok = parse_double(value).isNotNull()
    elif column in WHOLE_NUMBER_COLUMNS:
        ok = parse_whole_number(value).isNotNull()
    elif column in DATE_COLUMNS:
        ok = parse_iso_date(value).isNotNull()
    else:
        return F.lit(False)
    return value.isNotNull() & ~F.coalesce(ok, F.lit(False))


def raw_value_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs, padded, distinct and invalid values."""
    parts = []
    for table, df in raw_tables.items():
        columns = RAW_COLUMNS[table]
        long = df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("coluna"),
                            F.col(c).alias("valor"),
                            _invalid(c, F.col(c)).alias("invalido"),
                        )
                        for c in columns
                    ]
                )
            )
        ).withColumn("tabela", F.lit(table))
        parts.append(long)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    v = F.col("valor")
    padded = v.startswith(" ") | v.endswith(" ")
    return values.groupBy("tabela", "coluna").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(v.isNull()).alias("nulos"),
        F.count_if(F.coalesce(padded, F.lit(False))).alias("com_espacos"),
        F.count_distinct(v).alias("distintos"),
        F.count_if(F.col("invalido")).alias("invalidos"),
    )


def duplicate_key_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw keys found in two or more rows, with copies and distinct versions."""
    parts = []
    for table, df in raw_tables.items():
        key = KEYS[table]
        columns = list(RAW_COLUMNS[table])
        versions = df.filter(F.col(key).isNotNull()).groupBy(*columns).agg(
            F.count(F.lit(1)).alias("__copies")
        )
        per_key = versions.groupBy(F.col(key).alias("chave")).agg(
            F.sum("__copies").alias("copias"), F.count(F.lit(1)).alias("versoes")
        )
        parts.append(per_key.withColumn("tabela", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("copias") >= 2).select(
        "tabela", "chave", F.col("copias").cast("long"), "versoes"
    )


def orphan_order_references(
    orders: DataFrame, customers: DataFrame, parts: DataFrame
) -> DataFrame:
    """Cleaned orders whose customer, or named part, is missing from the
    cleaned dimensions, so they drop out of joined reports. The missing ids are
    found among the distinct ids first."""
    known_parts = parts.select(F.col("peca_id").alias("peca_utilizada"))
    joined = orders
    for key, known, flag in (
        ("cliente_id", customers.select("cliente_id"), "cliente_ausente"),
        ("peca_utilizada", known_parts, "peca_ausente"),
    ):
        named = orders.select(key).where(F.col(key).isNotNull()).distinct()
        missing = named.join(known, key, "left_anti").withColumn(flag, F.lit(True))
        joined = spread_join(joined, missing, key, "ordem_id", "left")
    return joined.filter("cliente_ausente or peca_ausente").select(
        "ordem_id",
        "cliente_id",
        "peca_utilizada",
        F.coalesce("cliente_ausente", F.lit(False)).alias("cliente_ausente"),
        F.coalesce("peca_ausente", F.lit(False)).alias("peca_ausente"),
        "status",
        "valor_total",
    )


def _rule_counts(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    key = F.col(KEYS[table])
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    aggs += [F.count(key).alias("__keys"), F.count_distinct(key).alias("__distinct")]
    totals = df.agg(*aggs)
    names = [*rules, "chave_repetida"]
    values = [F.col(n) for n in rules] + [F.col("__keys") - F.col("__distinct")]
    return totals.select(
        F.lit(table).alias("tabela"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("regra"), v.cast("long").alias("linhas"))
                    for n, v in zip(names, values)
                ]
            )
        ),
    )


def raw_quality_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows breaking each validation rule, per table, before any dedup."""
    c = raw_tables["clientes"]
    year = parse_whole_number(F.col("ano_veiculo"))
    cost, sale = parse_double(F.col("preco_custo")), parse_double(F.col("preco_venda"))
    value = parse_double(F.col("valor_servico"))
    d_in, d_out = parse_iso_date(F.col("data_entrada")), parse_iso_date(F.col("data_saida"))
    qty = parse_whole_number(F.col("quantidade"))
    reports = [
        _rule_counts("clientes", c, {
            "chave_nula": F.col("cliente_id").isNull(),
            "nome_nulo": F.col("nome").isNull(),
            "ano_invalido": year.isNull() | ~year.between(
                cleaning.MIN_VEHICLE_YEAR, cleaning.MAX_VEHICLE_YEAR
            ),
        }),
        _rule_counts("pecas", raw_tables["pecas"], {
            "chave_nula": F.col("peca_id").isNull(),
            "preco_invalido": cost.isNull() | sale.isNull() | (cost <= 0) | (sale <= 0),
            "venda_abaixo_custo": (cost > 0) & (sale > 0) & (sale < cost),
        }),
        _rule_counts("ordens", raw_tables["ordens"], {
            "chave_nula": F.col("ordem_id").isNull(),
            "cliente_nulo": F.col("cliente_id").isNull(),
            "valor_invalido": value.isNull() | (value <= 0),
            "datas_invalidas": d_in.isNull() | d_out.isNull() | (d_out < d_in),
        }),
        _rule_counts("estoque", raw_tables["estoque"], {
            "chave_nula": F.col("mov_id").isNull(),
            "peca_nula": F.col("peca_id").isNull(),
            "quantidade_invalida": qty.isNull() | (qty <= 0),
        }),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


COPIES_PER_PORTION = 10_000


def quarantine_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Every raw order row that does not reach the processed table, with the
    first reason that applies: chave_nula, duplicada, cliente_nulo,
    valor_invalido or datas_invalidas. Raw values are kept unchanged.

    Identical raw rows are first collapsed into one version with a copy
    count. The survivor of each id is chosen among versions, exactly as the
    cleaner does; one copy of the surviving version is kept (or quarantined
    for a broken rule) and every other copy is a duplicate.
    """
    columns = list(ORDER_COLUMNS)
    versions = raw_orders.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    keyed = versions.filter(F.col("ordem_id").isNotNull())
    casts = cleaning.order_casts()
    cast_names = {c: f"__cast_{c}" for c in casts}
    with_casts = keyed.select(
        *columns, *[expr.alias(cast_names[c]) for c, expr in casts.items()]
    )
    order = [cast_names.get(c, c) for c in columns if c != "ordem_id"]
    survivors = keep_first(with_casts, ["ordem_id"], order, [c for c in casts]).select(
        *[F.col(c).alias(f"__w_{c}") for c in columns], *cast_names.values()
    )
    flagged = versions.join(
        survivors,
        [F.col(c).eqNullSafe(F.col(f"__w_{c}")) for c in columns],
        "left",
    )
    is_survivor = F.col("__w_ordem_id").isNotNull()
    value = F.col(cast_names["valor_servico"])
    d_in, d_out = F.col(cast_names["data_entrada"]), F.col(cast_names["data_saida"])
    rule_reason = (
        F.when(F.col("cliente_id").isNull(), "cliente_nulo")
        .when(value.isNull() | (value <= 0), "valor_invalido")
        .when(d_in.isNull() | d_out.isNull() | (d_out < d_in), "datas_invalidas")
    )
    # One entry per copy: (reason, copies). A surviving version sends one copy
    # to its rule's reason (NULL when valid) and the rest to 'duplicada'.
    entries = F.when(
        F.col("ordem_id").isNull(),
        F.array(F.struct(F.lit("chave_nula").alias("motivo"), F.col("__copies").alias("n"))),
    ).when(
        is_survivor,
        F.array(
            F.struct(rule_reason.alias("motivo"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("duplicada").alias("motivo"), (F.col("__copies") - 1).alias("n")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit("duplicada").alias("motivo"), F.col("__copies").alias("n")))
    )
    exploded = flagged.select(*columns, F.inline(entries)).filter(
        F.col("motivo").isNotNull() & (F.col("n") > 0)
    )
    # A row repeated very often is written by many tasks: its copies are dealt
    # out in portions before they are expanded.
    last = F.floor((F.col("n") - 1) / COPIES_PER_PORTION)
    portions = exploded.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("__portion"))
    copies = F.least(F.lit(COPIES_PER_PORTION), F.col("n") - F.col("__portion") * COPIES_PER_PORTION)
    tasks = int(raw_orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return portions.repartition(tasks, "ordem_id", "__portion").select(
        *columns, "motivo", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("__copy")
    ).drop("__copy")
