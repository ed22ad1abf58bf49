-- Each month's three mechanics with the most completed revenue and their share.
SELECT ano, mes, posicao, mecanico, n AS total_ordens, CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(s) * ((2 * abs(s) * 10000 + month_s) // (2 * month_s)) AS DOUBLE) / 100 AS participacao_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY ano, mes ORDER BY s DESC, mecanico ASC NULLS LAST) AS posicao,
         sum(s) OVER (PARTITION BY ano, mes) AS month_s
  FROM (
    SELECT ano, mes, mecanico, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
    FROM clean_orders WHERE status = 'Concluído' GROUP BY ano, mes, mecanico
  )
) WHERE posicao <= 3
