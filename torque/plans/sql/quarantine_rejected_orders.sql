-- Raw order rows that do not reach the processed table, with the first reason.
WITH cast_rows AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(valor_servico, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trim(valor_servico, ' ') AS DOUBLE) END AS c_vs,
    CASE WHEN regexp_full_match(trim(valor_peca, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trim(valor_peca, ' ') AS DOUBLE) END AS c_vp,
    CASE WHEN regexp_full_match(data_entrada, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_entrada AS DATE) END AS c_de,
    CASE WHEN regexp_full_match(data_saida, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_saida AS DATE) END AS c_ds
  FROM ordens
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ordem_id ORDER BY
      cliente_id ASC NULLS LAST, mecanico ASC NULLS LAST, servico ASC NULLS LAST, c_vs ASC NULLS LAST,
      peca_utilizada ASC NULLS LAST, c_vp ASC NULLS LAST, c_de ASC NULLS LAST, c_ds ASC NULLS LAST,
      status ASC NULLS LAST, pagamento ASC NULLS LAST, valor_servico ASC NULLS LAST, valor_peca ASC NULLS LAST,
      data_entrada ASC NULLS LAST, data_saida ASC NULLS LAST) AS rn
  FROM cast_rows
)
SELECT ordem_id, cliente_id, mecanico, servico, valor_servico, peca_utilizada, valor_peca,
       data_entrada, data_saida, status, pagamento, motivo
FROM (
  SELECT *, CASE
      WHEN ordem_id IS NULL THEN 'chave_nula'
      WHEN rn > 1 THEN 'duplicada'
      WHEN cliente_id IS NULL THEN 'cliente_nulo'
      WHEN c_vs IS NULL OR c_vs <= 0 THEN 'valor_invalido'
      WHEN c_de IS NULL OR c_ds IS NULL OR c_ds < c_de THEN 'datas_invalidas'
    END AS motivo
  FROM ranked
) WHERE motivo IS NOT NULL
