-- Completed orders and revenue per month and payment method, with the method's share of the month.
SELECT ano, mes, pagamento, n AS total_ordens, CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST((20000 * n + month_n) // (2 * month_n) AS DOUBLE) / 100 AS participacao_pct
FROM (
  SELECT *, sum(n) OVER (PARTITION BY ano, mes) AS month_n
  FROM (
    SELECT ano, mes, pagamento, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
    FROM clean_orders WHERE status = 'Concluído' GROUP BY ano, mes, pagamento
  )
)
