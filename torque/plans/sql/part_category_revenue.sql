-- Part usage, part revenue and mean markup per category, orders of any status.
SELECT p.categoria, count(*) AS total_uso, count(DISTINCT p.peca_id) AS pecas_distintas,
       CAST(round(sum(CAST(o.valor_peca AS DECIMAL(38,10))), 2) AS DOUBLE) AS receita_pecas,
       any_value(mm.margem_media) AS margem_media
FROM clean_orders o JOIN clean_parts p ON o.peca_utilizada = p.peca_id
JOIN (
  SELECT categoria,
         CAST(sign(sum(m)) * ((2 * abs(sum(m)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS margem_media
  FROM (
    SELECT DISTINCT p2.peca_id, p2.categoria, CAST(round(p2.margem_pct * 100) AS HUGEINT) AS m
    FROM clean_parts p2 JOIN clean_orders o2 ON o2.peca_utilizada = p2.peca_id
  ) GROUP BY categoria
) mm ON mm.categoria IS NOT DISTINCT FROM p.categoria
GROUP BY p.categoria
