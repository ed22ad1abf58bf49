-- Raw rows breaking each validation rule, per table, before any dedup.
WITH c AS (
  SELECT cliente_id, nome,
    CASE WHEN regexp_full_match(trim(ano_veiculo, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trunc(try_cast(trim(ano_veiculo, ' ') AS DECIMAL(38,10))) AS INTEGER) END AS ano
  FROM clientes
), p AS (
  SELECT peca_id,
    CASE WHEN regexp_full_match(trim(preco_custo, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trim(preco_custo, ' ') AS DOUBLE) END AS custo,
    CASE WHEN regexp_full_match(trim(preco_venda, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trim(preco_venda, ' ') AS DOUBLE) END AS venda
  FROM pecas
), o AS (
  SELECT ordem_id, cliente_id,
    CASE WHEN regexp_full_match(trim(valor_servico, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trim(valor_servico, ' ') AS DOUBLE) END AS valor,
    CASE WHEN regexp_full_match(data_entrada, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_entrada AS DATE) END AS d_in,
    CASE WHEN regexp_full_match(data_saida, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(data_saida AS DATE) END AS d_out
  FROM ordens
), e AS (
  SELECT mov_id, peca_id,
    CASE WHEN regexp_full_match(trim(quantidade, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN try_cast(trunc(try_cast(trim(quantidade, ' ') AS DECIMAL(38,10))) AS INTEGER) END AS q
  FROM estoque
)
SELECT 'clientes' AS tabela, 'chave_nula' AS regra, count(*) FILTER (WHERE cliente_id IS NULL) AS linhas FROM c
UNION ALL SELECT 'clientes', 'nome_nulo', count(*) FILTER (WHERE nome IS NULL) FROM c
UNION ALL SELECT 'clientes', 'ano_invalido', count(*) FILTER (WHERE ano IS NULL OR ano NOT BETWEEN 1990 AND 2025) FROM c
UNION ALL SELECT 'clientes', 'chave_repetida', count(cliente_id) - count(DISTINCT cliente_id) FROM c
UNION ALL SELECT 'pecas', 'chave_nula', count(*) FILTER (WHERE peca_id IS NULL) FROM p
UNION ALL SELECT 'pecas', 'preco_invalido', count(*) FILTER (WHERE custo IS NULL OR venda IS NULL OR custo <= 0 OR venda <= 0) FROM p
UNION ALL SELECT 'pecas', 'venda_abaixo_custo', count(*) FILTER (WHERE custo > 0 AND venda > 0 AND venda < custo) FROM p
UNION ALL SELECT 'pecas', 'chave_repetida', count(peca_id) - count(DISTINCT peca_id) FROM p
UNION ALL SELECT 'ordens', 'chave_nula', count(*) FILTER (WHERE ordem_id IS NULL) FROM o
UNION ALL SELECT 'ordens', 'cliente_nulo', count(*) FILTER (WHERE cliente_id IS NULL) FROM o
UNION ALL SELECT 'ordens', 'valor_invalido', count(*) FILTER (WHERE valor IS NULL OR valor <= 0) FROM o
UNION ALL SELECT 'ordens', 'datas_invalidas', count(*) FILTER (WHERE d_in IS NULL OR d_out IS NULL OR d_out < d_in) FROM o
UNION ALL SELECT 'ordens', 'chave_repetida', count(ordem_id) - count(DISTINCT ordem_id) FROM o
UNION ALL SELECT 'estoque', 'chave_nula', count(*) FILTER (WHERE mov_id IS NULL) FROM e
UNION ALL SELECT 'estoque', 'peca_nula', count(*) FILTER (WHERE peca_id IS NULL) FROM e
UNION ALL SELECT 'estoque', 'quantidade_invalida', count(*) FILTER (WHERE q IS NULL OR q <= 0) FROM e
UNION ALL SELECT 'estoque', 'chave_repetida', count(mov_id) - count(DISTINCT mov_id) FROM e
