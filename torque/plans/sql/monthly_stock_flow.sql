-- Units in and out per part category and month with the running balance.
SELECT categoria, ano, mes, unidades_entrada, unidades_saida, saldo_mes,
       sum(saldo_mes) OVER (PARTITION BY categoria ORDER BY ano, mes) AS saldo_acumulado
FROM (
  SELECT p.categoria, s.ano, s.mes,
         coalesce(sum(s.quantidade_signed) FILTER (WHERE s.quantidade_signed > 0), 0) AS unidades_entrada,
         coalesce(sum(s.quantidade) FILTER (WHERE s.quantidade_signed < 0), 0) AS unidades_saida,
         sum(s.quantidade_signed) AS saldo_mes
  FROM clean_stock s LEFT JOIN clean_parts p ON s.peca_id = p.peca_id
  WHERE s.ano IS NOT NULL
  GROUP BY p.categoria, s.ano, s.mes
)
