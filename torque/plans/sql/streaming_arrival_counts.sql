-- Rows, distinct orders and completed rows per UTC arrival hour.
SELECT date_trunc('hour', timezone('UTC', recebido_em)) AS inicio_janela, count(*) AS linhas,
       count(DISTINCT ordem_id) AS ordens_distintas,
       count(*) FILTER (WHERE starts_with(lower(trim(status, ' ')), 'concl')) AS concluidas
FROM ordens_lotes GROUP BY 1
