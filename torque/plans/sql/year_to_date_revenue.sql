-- Running completed revenue and orders within each calendar year.
SELECT ano, mes, CAST(s AS DOUBLE) / 100 AS receita_mes,
       CAST(sum(s) OVER (PARTITION BY ano ORDER BY mes) AS DOUBLE) / 100 AS receita_acumulada,
       sum(n) OVER (PARTITION BY ano ORDER BY mes) AS ordens_acumuladas
FROM (
  SELECT ano, mes, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
  FROM clean_orders WHERE status = 'Concluído' GROUP BY ano, mes
)
