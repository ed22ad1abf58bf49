-- Completed-visit retention by first-visit month cohort.
WITH act AS (
  SELECT DISTINCT cliente_id, ano * 12 + mes - 1 AS m FROM clean_orders WHERE status = 'Concluído'
), coh AS (
  SELECT cliente_id, min(m) AS c FROM act GROUP BY cliente_id
), sizes AS (
  SELECT c, count(*) AS size FROM coh GROUP BY c
)
SELECT CAST(coh.c // 12 AS INTEGER) AS coorte_ano, CAST(coh.c % 12 + 1 AS INTEGER) AS coorte_mes,
       CAST(act.m - coh.c AS INTEGER) AS meses_depois, any_value(sizes.size) AS clientes_coorte,
       count(*) AS clientes_ativos,
       CAST((20000 * count(*) + any_value(sizes.size)) // (2 * any_value(sizes.size)) AS DOUBLE) / 100 AS retencao_pct
FROM act JOIN coh ON act.cliente_id = coh.cliente_id JOIN sizes ON sizes.c = coh.c
GROUP BY coh.c, act.m - coh.c
