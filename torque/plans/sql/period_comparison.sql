-- Completed orders, revenue and mean ticket of the latest check-in's year against the year before.
WITH s AS (
  SELECT count(*) FILTER (WHERE year(data_entrada) = last) AS n_now,
         count(*) FILTER (WHERE year(data_entrada) = last - 1) AS n_before,
         coalesce(sum(CAST(round(valor_total * 100) AS HUGEINT)) FILTER (WHERE year(data_entrada) = last), 0) AS s_now,
         coalesce(sum(CAST(round(valor_total * 100) AS HUGEINT)) FILTER (WHERE year(data_entrada) = last - 1), 0) AS s_before
  FROM clean_orders, (SELECT max(year(data_entrada)) AS last FROM clean_orders) WHERE starts_with(lower(status), 'concl')
), v AS (
  SELECT 'ordens_concluidas' AS metrica, CAST(n_now * 100 AS HUGEINT) AS a, CAST(n_before * 100 AS HUGEINT) AS b FROM s
  UNION ALL SELECT 'receita_total', s_now, s_before FROM s
  UNION ALL SELECT 'ticket_medio',
         CASE WHEN n_now > 0 THEN sign(s_now) * ((2 * abs(s_now) + n_now) // (2 * n_now)) END,
         CASE WHEN n_before > 0 THEN sign(s_before) * ((2 * abs(s_before) + n_before) // (2 * n_before)) END FROM s
)
SELECT metrica, CAST(a AS DOUBLE) / 100 AS valor_atual, CAST(b AS DOUBLE) / 100 AS valor_anterior,
       CAST(a - b AS DOUBLE) / 100 AS variacao,
       CASE WHEN b IS NOT NULL AND b <> 0
            THEN CAST(sign((a - b) * sign(b)) * ((2 * abs(a - b) * 10000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 100 END AS variacao_pct
FROM v
