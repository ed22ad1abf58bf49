-- Days between consecutive completed visit days per customer.
WITH days AS (
  SELECT DISTINCT cliente_id, data_entrada FROM clean_orders WHERE status = 'Concluído'
), gaps AS (
  SELECT cliente_id, date_diff('day', lag(data_entrada) OVER (PARTITION BY cliente_id ORDER BY data_entrada), data_entrada) AS gap
  FROM days
)
SELECT cliente_id, count(*) AS dias_visita,
       CAST((20 * sum(gap) + count(gap)) // (2 * count(gap)) AS DOUBLE) / 10 AS intervalo_medio,
       CAST(min(gap) AS INTEGER) AS intervalo_min, CAST(max(gap) AS INTEGER) AS intervalo_max
FROM gaps GROUP BY cliente_id HAVING count(*) >= 2
