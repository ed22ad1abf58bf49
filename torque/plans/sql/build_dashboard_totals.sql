SELECT data_entrada, mecanico, status, count(*) AS total_ordens,
       round(sum(valor_servico::DECIMAL(30,6)), 2)::DOUBLE AS receita_servicos,
       round(sum(coalesce(valor_peca, 0)::DECIMAL(30,6)), 2)::DOUBLE AS receita_pecas,
       round(sum(valor_total::DECIMAL(30,2)), 2)::DOUBLE AS receita_total
FROM clean_orders
GROUP BY data_entrada, mecanico, status
