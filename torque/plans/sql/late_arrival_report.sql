-- Versions per check-in month arriving more than 30 days after check-out.
SELECT ano, mes, count(*) AS versoes, count(*) FILTER (WHERE delay > 30) AS atrasadas,
       CAST(max(delay) AS INTEGER) AS atraso_max_dias,
       CAST((20000 * count(*) FILTER (WHERE delay > 30) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_atrasadas
FROM (SELECT *, date_diff('day', data_saida, CAST(recebido_em AS DATE)) AS delay FROM _valid_versions)
GROUP BY ano, mes
