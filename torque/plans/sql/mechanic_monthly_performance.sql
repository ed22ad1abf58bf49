-- Per mechanic and check-in month: handled, completed, cancelled, completed revenue, mean days.
SELECT mecanico, ano, mes, count(*) AS total_ordens,
       count(*) FILTER (WHERE status = 'Concluído') AS concluidas,
       count(*) FILTER (WHERE status = 'Cancelado') AS canceladas,
       coalesce(CAST(sum(CAST(round(valor_total * 100) AS HUGEINT)) FILTER (WHERE status = 'Concluído') AS DOUBLE) / 100, 0.0) AS receita_concluida,
       CAST(sign(sum(dias_servico)) * ((20 * abs(sum(CAST(dias_servico AS HUGEINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 10 AS media_dias
FROM clean_orders GROUP BY mecanico, ano, mes
