-- Nearest-rank median and 90th percentile of days and value per service.
WITH d AS (
  SELECT servico, dias_servico, valor_total,
         row_number() OVER (PARTITION BY servico ORDER BY dias_servico) AS rd,
         row_number() OVER (PARTITION BY servico ORDER BY valor_total) AS rv,
         count(*) OVER (PARTITION BY servico) AS n
  FROM clean_orders WHERE status = 'Concluído'
)
SELECT servico, any_value(n) AS total_ordens,
       CAST(min(dias_servico) AS INTEGER) AS dias_min,
       CAST(any_value(dias_servico) FILTER (WHERE rd = CAST(ceil(0.5 * n) AS BIGINT)) AS INTEGER) AS dias_mediana,
       CAST(any_value(dias_servico) FILTER (WHERE rd = CAST(ceil(0.9 * n) AS BIGINT)) AS INTEGER) AS dias_p90,
       CAST(max(dias_servico) AS INTEGER) AS dias_max,
       any_value(valor_total) FILTER (WHERE rv = CAST(ceil(0.5 * n) AS BIGINT)) AS valor_mediana,
       any_value(valor_total) FILTER (WHERE rv = CAST(ceil(0.9 * n) AS BIGINT)) AS valor_p90
FROM d GROUP BY servico
