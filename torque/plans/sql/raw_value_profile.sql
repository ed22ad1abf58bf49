-- Per raw table and column: rows, NULLs, padded, distinct and unparseable values.
WITH long AS (
  SELECT 'clientes' AS tabela, unnest(['cliente_id', 'nome', 'cpf', 'telefone', 'email', 'cidade', 'estado',
         'marca_veiculo', 'modelo_veiculo', 'ano_veiculo', 'placa', 'data_cadastro']) AS coluna,
         unnest([cliente_id, nome, cpf, telefone, email, cidade, estado, marca_veiculo, modelo_veiculo,
                 ano_veiculo, placa, data_cadastro]) AS valor FROM clientes
  UNION ALL
  SELECT 'pecas', unnest(['peca_id', 'nome', 'categoria', 'fornecedor', 'preco_custo', 'preco_venda', 'estoque_atual']),
         unnest([peca_id, nome, categoria, fornecedor, preco_custo, preco_venda, estoque_atual]) FROM pecas
  UNION ALL
  SELECT 'ordens', unnest(['ordem_id', 'cliente_id', 'mecanico', 'servico', 'valor_servico', 'peca_utilizada',
         'valor_peca', 'data_entrada', 'data_saida', 'status', 'pagamento']),
         unnest([ordem_id, cliente_id, mecanico, servico, valor_servico, peca_utilizada, valor_peca,
                 data_entrada, data_saida, status, pagamento]) FROM ordens
  UNION ALL
  SELECT 'estoque', unnest(['mov_id', 'peca_id', 'tipo', 'quantidade', 'fornecedor', 'data', 'responsavel']),
         unnest([mov_id, peca_id, tipo, quantidade, fornecedor, data, responsavel]) FROM estoque
), typed AS (
  SELECT *,
    CASE
      WHEN valor IS NULL THEN false
      WHEN coluna IN ('preco_custo', 'preco_venda', 'valor_servico', 'valor_peca')
        THEN NOT regexp_full_match(trim(valor, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      WHEN coluna IN ('ano_veiculo', 'estoque_atual', 'quantidade')
        THEN NOT coalesce(regexp_full_match(trim(valor, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             AND try_cast(trunc(try_cast(trim(valor, ' ') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL, false)
      WHEN coluna IN ('data_cadastro', 'data_entrada', 'data_saida', 'data')
        THEN NOT coalesce(regexp_full_match(valor, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(valor AS DATE) IS NOT NULL, false)
      ELSE false
    END AS invalido
  FROM long
)
SELECT tabela, coluna, count(*) AS linhas, count(*) FILTER (WHERE valor IS NULL) AS nulos,
       count(*) FILTER (WHERE starts_with(valor, ' ') OR ends_with(valor, ' ')) AS com_espacos,
       count(DISTINCT valor) AS distintos, count(*) FILTER (WHERE invalido) AS invalidos
FROM typed GROUP BY tabela, coluna
