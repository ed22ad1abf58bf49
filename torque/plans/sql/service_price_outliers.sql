-- Orders more than five median absolute deviations from their service's median price.
WITH med AS (
  SELECT servico, any_value(valor_servico) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS m FROM (
    SELECT servico, valor_servico, row_number() OVER (PARTITION BY servico ORDER BY valor_servico) AS r,
           count(*) OVER (PARTITION BY servico) AS n FROM clean_orders
  ) GROUP BY servico
), dev AS (
  SELECT o.ordem_id, o.servico, o.valor_servico, med.m,
         abs(CAST(o.valor_servico AS DECIMAL(38,10)) - CAST(med.m AS DECIMAL(38,10))) AS d
  FROM clean_orders o JOIN med ON o.servico IS NOT DISTINCT FROM med.servico
), mad AS (
  SELECT servico, any_value(d) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS mad FROM (
    SELECT servico, d, row_number() OVER (PARTITION BY servico ORDER BY d) AS r,
           count(*) OVER (PARTITION BY servico) AS n FROM dev
  ) GROUP BY servico
)
SELECT dev.ordem_id, dev.servico, dev.valor_servico, dev.m AS mediana_servico,
       CAST(sign(x) * ((2 * abs(x) * 100 + y) // (2 * y)) AS DOUBLE) / 100 AS desvio
FROM (
  SELECT dev.*, mad.mad,
         CAST((CAST(dev.valor_servico AS DECIMAL(38,10)) - CAST(dev.m AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS x,
         CAST(mad.mad * 10000000000 AS HUGEINT) AS y
  FROM dev JOIN mad ON dev.servico IS NOT DISTINCT FROM mad.servico
) dev
WHERE mad > 0 AND d > 5 * mad
