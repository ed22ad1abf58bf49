-- Completed revenue and volume per customer state and vehicle make.
SELECT c.estado, c.marca_veiculo, count(*) AS total_ordens, count(DISTINCT o.cliente_id) AS clientes,
       CAST(sum(CAST(round(o.valor_total * 100) AS HUGEINT)) AS DOUBLE) / 100 AS receita_total,
       CAST(sign(sum(CAST(round(o.valor_total * 100) AS HUGEINT)))
            * ((2 * abs(sum(CAST(round(o.valor_total * 100) AS HUGEINT))) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS ticket_medio
FROM clean_orders o JOIN clean_customers c ON o.cliente_id = c.cliente_id
WHERE o.status = 'Concluído'
GROUP BY c.estado, c.marca_veiculo
