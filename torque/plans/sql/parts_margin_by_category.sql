-- Markup per category and the raw part ids of the category the price rules rejected.
WITH ranked AS (
  SELECT categoria, margem_pct, row_number() OVER (PARTITION BY categoria ORDER BY margem_pct) AS r,
         count(*) OVER (PARTITION BY categoria) AS n, CAST(round(margem_pct * 100) AS HUGEINT) AS m
  FROM clean_parts
), stats AS (
  SELECT categoria, count(*) AS pecas,
         CAST(sign(sum(m)) * ((2 * abs(sum(m)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS margem_media,
         any_value(margem_pct) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS margem_mediana,
         max(margem_pct) AS margem_max
  FROM ranked GROUP BY categoria
), rejected AS (
  SELECT trim(r.categoria, ' ') AS categoria, count(DISTINCT r.peca_id) AS rejeitadas
  FROM pecas r WHERE r.peca_id IS NOT NULL AND r.peca_id NOT IN (SELECT peca_id FROM clean_parts)
  GROUP BY 1
)
SELECT coalesce(s.categoria, j.categoria) AS categoria, coalesce(s.pecas, 0) AS pecas, s.margem_media,
       s.margem_mediana, s.margem_max, coalesce(j.rejeitadas, 0) AS rejeitadas
FROM stats s FULL OUTER JOIN rejected j ON s.categoria IS NOT DISTINCT FROM j.categoria
