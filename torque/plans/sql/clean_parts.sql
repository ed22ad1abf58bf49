-- Cleaned parts with markup over cost, exact and rounded half away from zero.
SELECT peca_id, trim(nome, ' ') AS nome, trim(categoria, ' ') AS categoria, fornecedor,
       preco_custo, preco_venda, estoque_atual,
       CAST(sign(m_num) * ((2 * abs(m_num) * 100 + m_den) // (2 * m_den)) AS DOUBLE) / 100 AS margem_pct
FROM (
  SELECT *,
    CAST(round((CAST(preco_venda AS DECIMAL(38,10)) - CAST(preco_custo AS DECIMAL(38,10))) * 100 * 10000000000) AS HUGEINT) AS m_num,
    CAST(round(CAST(preco_custo AS DECIMAL(38,10)) * 10000000000) AS HUGEINT) AS m_den
  FROM (
    SELECT *, row_number() OVER (PARTITION BY peca_id ORDER BY
        nome ASC NULLS LAST, categoria ASC NULLS LAST, fornecedor ASC NULLS LAST,
        preco_custo ASC NULLS LAST, preco_venda ASC NULLS LAST, estoque_atual ASC NULLS LAST,
        raw_custo ASC NULLS LAST, raw_venda ASC NULLS LAST, raw_estoque ASC NULLS LAST) AS rn
    FROM (
      SELECT peca_id, nome, categoria, fornecedor,
        CASE WHEN regexp_full_match(trim(preco_custo, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(trim(preco_custo, ' ') AS DOUBLE) END AS preco_custo,
        CASE WHEN regexp_full_match(trim(preco_venda, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(trim(preco_venda, ' ') AS DOUBLE) END AS preco_venda,
        CASE WHEN regexp_full_match(trim(estoque_atual, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(trunc(try_cast(trim(estoque_atual, ' ') AS DECIMAL(38,10))) AS INTEGER) END AS estoque_atual,
        preco_custo AS raw_custo, preco_venda AS raw_venda, estoque_atual AS raw_estoque
      FROM pecas
    )
  )
  WHERE rn = 1 AND peca_id IS NOT NULL AND preco_custo > 0 AND preco_venda > 0 AND preco_venda >= preco_custo
)
