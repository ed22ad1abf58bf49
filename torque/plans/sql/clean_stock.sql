-- Cleaned stock movements with a signed quantity.
SELECT mov_id, peca_id, trim(tipo, ' ') AS tipo, quantidade, fornecedor, data, responsavel,
       CASE WHEN trim(tipo, ' ') = 'Saída' THEN -quantidade ELSE quantidade END AS quantidade_signed,
       CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes
FROM (
  SELECT *, row_number() OVER (PARTITION BY mov_id ORDER BY
      peca_id ASC NULLS LAST, tipo ASC NULLS LAST, quantidade ASC NULLS LAST,
      fornecedor ASC NULLS LAST, data ASC NULLS LAST, responsavel ASC NULLS LAST,
      raw_q ASC NULLS LAST, raw_d ASC NULLS LAST) AS rn
  FROM (
    SELECT mov_id, peca_id, tipo,
      CASE WHEN regexp_full_match(trim(quantidade, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(trunc(try_cast(trim(quantidade, ' ') AS DECIMAL(38,10))) AS INTEGER) END AS quantidade,
      fornecedor,
      CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data AS DATE) END AS data,
      responsavel, quantidade AS raw_q, data AS raw_d
    FROM estoque
  )
)
WHERE rn = 1 AND mov_id IS NOT NULL AND peca_id IS NOT NULL AND quantidade > 0
