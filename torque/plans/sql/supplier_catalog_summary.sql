-- Sellable parts, categories, markup and units on hand per supplier.
SELECT fornecedor, count(*) AS pecas, count(DISTINCT categoria) AS categorias,
       CAST(sign(sum(m)) * ((2 * abs(sum(m)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS margem_media,
       min(margem_pct) AS margem_min, max(margem_pct) AS margem_max,
       sum(estoque_atual) AS unidades_em_estoque
FROM (SELECT *, CAST(round(margem_pct * 100) AS HUGEINT) AS m FROM clean_parts)
GROUP BY fornecedor
