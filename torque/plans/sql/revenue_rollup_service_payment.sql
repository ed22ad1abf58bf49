-- Completed revenue by service and payment method with every subtotal.
SELECT CASE grouping(servico, pagamento) WHEN 0 THEN 'servico_pagamento' WHEN 1 THEN 'servico'
            WHEN 2 THEN 'pagamento' ELSE 'total' END AS nivel,
       servico, pagamento, count(*) AS total_ordens,
       CAST(sum(CAST(round(valor_total * 100) AS HUGEINT)) AS DOUBLE) / 100 AS receita_total
FROM clean_orders WHERE status = 'Concluído'
GROUP BY CUBE (servico, pagamento)
