-- Cleaned orders whose customer or named part is missing from the cleaned dimensions.
SELECT o.ordem_id, o.cliente_id, o.peca_utilizada, c.cliente_id IS NULL AS cliente_ausente,
       (o.peca_utilizada IS NOT NULL AND p.peca_id IS NULL) AS peca_ausente, o.status, o.valor_total
FROM clean_orders o
LEFT JOIN clean_customers c ON o.cliente_id = c.cliente_id
LEFT JOIN clean_parts p ON o.peca_utilizada = p.peca_id
WHERE c.cliente_id IS NULL OR (o.peca_utilizada IS NOT NULL AND p.peca_id IS NULL)
