-- Completed orders (exact status) per payment method, most used first.
SELECT pagamento, n AS total_ordens,
       CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS ticket_medio
FROM (
  SELECT pagamento, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s
  FROM clean_orders WHERE status = 'Concluído' GROUP BY pagamento
)
ORDER BY total_ordens DESC, pagamento ASC NULLS LAST
