-- Each order's latest valid re-sent version, else its cleaned base row.
SELECT ordem_id, cliente_id, mecanico, servico, valor_servico, peca_utilizada, valor_peca,
       data_entrada, data_saida, status, pagamento, valor_total, dias_servico, ano, mes, origem, recebido_em
FROM (
  SELECT *, row_number() OVER (PARTITION BY ordem_id ORDER BY origem DESC, recebido_em DESC NULLS LAST) AS rn
  FROM (
    SELECT *, 'base' AS origem, CAST(NULL AS TIMESTAMP) AS recebido_em FROM clean_orders
    UNION ALL BY NAME
    SELECT *, 'lote' AS origem FROM _valid_versions
  )
) WHERE rn = 1
