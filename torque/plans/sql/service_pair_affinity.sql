-- Ordered service pairs bought by the same customers, with support at least 1%.
WITH baskets AS (
  SELECT DISTINCT cliente_id, servico FROM clean_orders WHERE status = 'Concluído' AND servico IS NOT NULL
), n AS (SELECT count(DISTINCT cliente_id) AS n FROM baskets),
items AS (SELECT servico, count(*) AS c FROM baskets GROUP BY servico),
pairs AS (
  SELECT a.servico AS servico_a, b.servico AS servico_b, count(*) AS k
  FROM baskets a JOIN baskets b ON a.cliente_id = b.cliente_id AND a.servico <> b.servico
  GROUP BY 1, 2
)
SELECT servico_a, servico_b, k AS clientes_ab, k / n.n AS suporte, k / ia.c AS confianca,
       (k / ia.c) / (ib.c / n.n) AS lift
FROM pairs, n, items ia, items ib
WHERE ia.servico = pairs.servico_a AND ib.servico = pairs.servico_b AND k / n.n >= 0.01
