-- Completed revenue per calendar month with the previous month and growth.
WITH monthly AS (
  SELECT ano * 12 + mes - 1 AS m, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
  FROM clean_orders WHERE status = 'Concluído' GROUP BY 1
), cal AS (
  SELECT unnest(range((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly) + 1)) AS m
), filled AS (
  SELECT cal.m, coalesce(monthly.s, 0) AS s FROM cal LEFT JOIN monthly ON cal.m = monthly.m
)
SELECT CAST(a.m // 12 AS INTEGER) AS ano, CAST(a.m % 12 + 1 AS INTEGER) AS mes,
       CAST(a.s AS DOUBLE) / 100 AS receita_total, CAST(b.s AS DOUBLE) / 100 AS receita_mes_anterior,
       CASE WHEN b.s IS NOT NULL AND b.s <> 0
            THEN CAST(sign((a.s - b.s) * sign(b.s)) * ((2 * abs(a.s - b.s) * 10000 + abs(b.s)) // (2 * abs(b.s))) AS DOUBLE) / 100 END AS crescimento_pct
FROM filled a LEFT JOIN filled b ON b.m = a.m - 1
