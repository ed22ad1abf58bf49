-- Completed orders (exact status) per check-in year and month.
SELECT ano, mes, n AS total_ordens,
       CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS ticket_medio
FROM (
  SELECT ano, mes, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
  FROM clean_orders WHERE status = 'Concluído' GROUP BY ano, mes
)
ORDER BY ano, mes
