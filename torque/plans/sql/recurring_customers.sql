-- The twenty known customers with the most completed visits.
SELECT a.cliente_id, n AS total_visitas,
       CAST(s AS DOUBLE) / 100 AS gasto_total,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS ticket_medio,
       primeira_visita, ultima_visita, c.nome, c.cidade, c.estado, c.marca_veiculo, c.modelo_veiculo
FROM (
  SELECT cliente_id, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s,
         min(data_entrada) AS primeira_visita, max(data_entrada) AS ultima_visita
  FROM clean_orders WHERE status = 'Concluído' GROUP BY cliente_id
) a JOIN clean_customers c ON a.cliente_id = c.cliente_id
ORDER BY total_visitas DESC, a.cliente_id ASC
LIMIT 20
