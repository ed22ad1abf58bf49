-- The four dashboard KPIs over all cleaned orders (no filters).
SELECT done AS ordens_concluidas,
       CASE WHEN n > 0 THEN CAST((20000 * done + n) // (2 * n) AS DOUBLE) / 100 END AS taxa_conclusao,
       CAST(s AS DOUBLE) / 100 AS receita_concluida,
       CASE WHEN done > 0 THEN CAST(sign(s) * ((2 * abs(s) + done) // (2 * done)) AS DOUBLE) / 100 END AS ticket_medio
FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE starts_with(lower(status), 'concl')) AS done,
         sum(CAST(round(valor_total * 100) AS HUGEINT)) FILTER (WHERE starts_with(lower(status), 'concl')) AS s
  FROM clean_orders
)
