-- Completed orders per mechanic and service with the service's share of the mechanic's work.
SELECT mecanico, servico, n AS total_ordens, CAST(s AS DOUBLE) / 100 AS receita_total,
       CAST(sign(d) * ((20 * abs(d) + n) // (2 * n)) AS DOUBLE) / 10 AS media_dias,
       CAST((20000 * n + mech_n) // (2 * mech_n) AS DOUBLE) / 100 AS participacao_pct
FROM (
  SELECT *, sum(n) OVER (PARTITION BY mecanico) AS mech_n
  FROM (
    SELECT mecanico, servico, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s,
           sum(CAST(dias_servico AS HUGEINT)) AS d
    FROM clean_orders WHERE status = 'Concluído' GROUP BY mecanico, servico
  )
)
