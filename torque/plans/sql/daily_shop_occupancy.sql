-- Vehicles in the shop per day (check-in day up to, not including, check-out), overall and per mechanic.
WITH active AS (
  SELECT mecanico, data_entrada, data_saida FROM clean_orders WHERE status IS NULL OR status <> 'Cancelado'
), cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(data_entrada) FROM active),
                                     (SELECT max(data_saida) FROM active) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS dia
), occ AS (
  SELECT CAST(unnest(generate_series(data_entrada, data_saida - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS dia, mecanico
  FROM active WHERE data_saida > data_entrada
), per AS (
  SELECT dia, mecanico, count(*) AS n FROM occ GROUP BY dia, mecanico
)
SELECT cal.dia, coalesce(sum(per.n), 0) AS veiculos, coalesce(max(per.n), 0) AS max_por_mecanico
FROM cal LEFT JOIN per ON per.dia = cal.dia GROUP BY cal.dia
