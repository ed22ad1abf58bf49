-- Valid cleaned versions of re-sent orders: one per (ordem_id, recebido_em),
-- the first by the other columns after casting, kept only when valid.
SELECT ordem_id, cliente_id, mecanico, trim(servico, ' ') AS servico, valor_servico,
       peca_utilizada, valor_peca, data_entrada, data_saida, trim(status, ' ') AS status,
       trim(pagamento, ' ') AS pagamento,
       CAST(round(CAST(valor_servico AS DECIMAL(38,10)) + coalesce(CAST(valor_peca AS DECIMAL(38,10)), 0), 2) AS DOUBLE) AS valor_total,
       CAST(date_diff('day', data_entrada, data_saida) AS INTEGER) AS dias_servico,
       CAST(year(data_entrada) AS INTEGER) AS ano, CAST(month(data_entrada) AS INTEGER) AS mes,
       timezone('UTC', recebido_em) AS recebido_em
FROM (
  SELECT *, row_number() OVER (PARTITION BY ordem_id, recebido_em ORDER BY
      cliente_id ASC NULLS LAST, mecanico ASC NULLS LAST, servico ASC NULLS LAST,
      valor_servico ASC NULLS LAST, peca_utilizada ASC NULLS LAST, valor_peca ASC NULLS LAST,
      data_entrada ASC NULLS LAST, data_saida ASC NULLS LAST, status ASC NULLS LAST,
      pagamento ASC NULLS LAST, raw_vs ASC NULLS LAST, raw_vp ASC NULLS LAST,
      raw_de ASC NULLS LAST, raw_ds ASC NULLS LAST) AS rn
  FROM (
    SELECT ordem_id, cliente_id, mecanico, servico,
      CASE WHEN regexp_full_match(trim(valor_servico, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(trim(valor_servico, ' ') AS DOUBLE) END AS valor_servico,
      peca_utilizada,
      CASE WHEN regexp_full_match(trim(valor_peca, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(trim(valor_peca, ' ') AS DOUBLE) END AS valor_peca,
      CASE WHEN regexp_full_match(data_entrada, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(data_entrada AS DATE) END AS data_entrada,
      CASE WHEN regexp_full_match(data_saida, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(data_saida AS DATE) END AS data_saida,
      status, pagamento, recebido_em,
      valor_servico AS raw_vs, valor_peca AS raw_vp, data_entrada AS raw_de, data_saida AS raw_ds
    FROM ordens_lotes WHERE ordem_id IS NOT NULL
  )
)
WHERE rn = 1 AND cliente_id IS NOT NULL AND valor_servico > 0
  AND data_entrada IS NOT NULL AND data_saida IS NOT NULL AND data_saida >= data_entrada
