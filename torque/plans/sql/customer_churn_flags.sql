-- Known customers with a completed visit, flagged after 180 days without one.
SELECT a.cliente_id, c.nome, a.ultima AS ultima_visita,
       CAST(date_diff('day', a.ultima, (SELECT max(data_entrada) FROM clean_orders)) AS INTEGER) AS dias_sem_visita,
       a.n AS total_visitas,
       date_diff('day', a.ultima, (SELECT max(data_entrada) FROM clean_orders)) > 180 AS em_risco
FROM (
  SELECT cliente_id, max(data_entrada) AS ultima, count(*) AS n
  FROM clean_orders WHERE status = 'Concluído' GROUP BY cliente_id
) a JOIN clean_customers c ON a.cliente_id = c.cliente_id
