-- Taxpayer numbers (digits only, exactly 11) held by two or more customer ids.
SELECT cpf_digitos, count(DISTINCT cliente_id) AS total_ids,
       list_sort(list_distinct(list(cliente_id))) AS ids, list_sort(list_distinct(list(nome))) AS nomes
FROM (SELECT regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf_digitos, cliente_id, nome FROM clean_customers)
WHERE length(cpf_digitos) = 11
GROUP BY cpf_digitos HAVING count(DISTINCT cliente_id) >= 2
