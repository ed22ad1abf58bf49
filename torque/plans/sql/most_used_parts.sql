-- The twenty catalogue parts named on the most orders of any status.
SELECT u.peca_utilizada, u.total_uso, u.receita_pecas, p.peca_id, p.nome, p.categoria,
       p.preco_custo, p.preco_venda, p.margem_pct
FROM (
  SELECT peca_utilizada, count(*) AS total_uso,
         CAST(round(sum(CAST(valor_peca AS DECIMAL(38,10))), 2) AS DOUBLE) AS receita_pecas
  FROM clean_orders WHERE peca_utilizada IS NOT NULL GROUP BY peca_utilizada
) u JOIN clean_parts p ON u.peca_utilizada = p.peca_id
ORDER BY u.total_uso DESC, u.peca_utilizada ASC
LIMIT 20
