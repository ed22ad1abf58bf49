-- Incoming deliveries, units and distinct parts per supplier and year.
SELECT fornecedor, ano, count(*) AS entregas, sum(quantidade) AS unidades,
       count(DISTINCT peca_id) AS pecas_distintas
FROM clean_stock WHERE quantidade_signed > 0 GROUP BY fornecedor, ano
