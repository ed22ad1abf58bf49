-- Each state's five known customers with the highest completed spend.
SELECT estado, posicao, cliente_id, nome, gasto_total, total_visitas FROM (
  SELECT c.estado, c.cliente_id, c.nome, CAST(a.s AS DOUBLE) / 100 AS gasto_total, a.n AS total_visitas,
         row_number() OVER (PARTITION BY c.estado ORDER BY a.s DESC, c.cliente_id ASC) AS posicao
  FROM (
    SELECT cliente_id, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
    FROM clean_orders WHERE status = 'Concluído' GROUP BY cliente_id
  ) a JOIN clean_customers c ON a.cliente_id = c.cliente_id
) WHERE posicao <= 5
