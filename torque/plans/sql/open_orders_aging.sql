-- Open orders at the latest check-in date, with days open and an age band.
SELECT ordem_id, mecanico, servico, status, data_entrada, dias_aberta,
       CASE WHEN dias_aberta <= 7 THEN '0-7' WHEN dias_aberta <= 30 THEN '8-30'
            WHEN dias_aberta <= 90 THEN '31-90' ELSE '>90' END AS faixa
FROM (
  SELECT *, CAST(date_diff('day', data_entrada, (SELECT max(data_entrada) FROM clean_orders)) AS INTEGER) AS dias_aberta
  FROM clean_orders
  WHERE status IN ('Em andamento', 'Aguardando peça')
)
