-- Completed revenue per day and over the trailing 30 days, every day in the span.
WITH daily AS (
  SELECT data_entrada AS dia, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s, count(*) AS n
  FROM clean_orders WHERE status = 'Concluído' GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(dia) FROM daily), (SELECT max(dia) FROM daily), INTERVAL 1 DAY)) AS DATE) AS dia
)
SELECT cal.dia, CAST(coalesce(d.s, 0) AS DOUBLE) / 100 AS receita_dia,
       CAST(coalesce((SELECT sum(s) FROM daily w WHERE w.dia BETWEEN cal.dia - INTERVAL 29 DAY AND cal.dia), 0) AS DOUBLE) / 100 AS receita_30d,
       coalesce((SELECT sum(n) FROM daily w WHERE w.dia BETWEEN cal.dia - INTERVAL 29 DAY AND cal.dia), 0) AS ordens_30d
FROM cal LEFT JOIN daily d ON d.dia = cal.dia
