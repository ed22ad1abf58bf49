-- Monthly completed revenue over the merged orders.
WITH merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ordem_id ORDER BY origem DESC, recebido_em DESC NULLS LAST) AS rn
    FROM (
      SELECT *, 'base' AS origem, CAST(NULL AS TIMESTAMP) AS recebido_em FROM clean_orders
      UNION ALL BY NAME
      SELECT *, 'lote' AS origem FROM _valid_versions
    )
  ) WHERE rn = 1
)
SELECT ano, mes, n AS total_ordens, CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS ticket_medio
FROM (
  SELECT ano, mes, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
  FROM merged WHERE status = 'Concluído' GROUP BY ano, mes
)
ORDER BY ano, mes
