-- Completed orders (exact status) per service: count, revenue, mean ticket, mean days.
SELECT servico, n AS total_ordens,
       CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS ticket_medio,
       CAST(sign(d) * ((20 * abs(d) + n) // (2 * n)) AS DOUBLE) / 10 AS media_dias
FROM (
  SELECT servico, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s,
         sum(CAST(dias_servico AS HUGEINT)) AS d
  FROM clean_orders WHERE status = 'Concluído' GROUP BY servico
)
ORDER BY receita_total DESC, servico ASC NULLS LAST
