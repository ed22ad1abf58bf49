-- Net stock movement per part next to the catalogue's units on hand.
SELECT m.peca_id, movimentos, entradas, saidas, entradas - saidas AS saldo, p.estoque_atual,
       p.estoque_atual - (entradas - saidas) AS diferenca
FROM (
  SELECT peca_id, count(*) AS movimentos,
         coalesce(sum(quantidade_signed) FILTER (WHERE quantidade_signed > 0), 0) AS entradas,
         coalesce(sum(quantidade) FILTER (WHERE quantidade_signed < 0), 0) AS saidas
  FROM clean_stock GROUP BY peca_id
) m LEFT JOIN clean_parts p ON m.peca_id = p.peca_id
