-- Every cleaned customer's completed-visit history in one row.
SELECT c.cliente_id, c.nome, c.estado, c.marca_veiculo, coalesce(a.n, 0) AS total_visitas,
       coalesce(CAST(a.s AS DOUBLE) / 100, 0.0) AS gasto_total, a.primeira, a.ultima,
       CAST(date_diff('day', a.primeira, a.ultima) AS INTEGER) AS dias_como_cliente
FROM clean_customers c LEFT JOIN (
  SELECT cliente_id, count(*) AS n, sum(CAST(round(valor_total * 100) AS HUGEINT)) AS s,
         min(data_entrada) AS primeira, max(data_entrada) AS ultima
  FROM clean_orders WHERE status = 'Concluído' GROUP BY cliente_id
) a ON a.cliente_id = c.cliente_id
