-- Orders per check-in month split by standard status.
SELECT ano, mes,
       count(*) FILTER (WHERE status = 'Concluído') AS concluido,
       count(*) FILTER (WHERE status = 'Em andamento') AS em_andamento,
       count(*) FILTER (WHERE status = 'Aguardando peça') AS aguardando_peca,
       count(*) FILTER (WHERE status = 'Cancelado') AS cancelado,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Concluído', 'Em andamento', 'Aguardando peça', 'Cancelado')) AS outros,
       count(*) AS total
FROM clean_orders GROUP BY ano, mes
