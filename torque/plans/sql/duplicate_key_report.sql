-- Raw keys found in two or more rows, with copies and distinct versions.
WITH keyed AS (
  SELECT 'clientes' AS tabela, cliente_id AS chave, md5(concat_ws('|', list_transform(
         [cliente_id, nome, cpf, telefone, email, cidade, estado, marca_veiculo, modelo_veiculo, ano_veiculo, placa, data_cadastro],
         lambda x: coalesce('v' || x, 'n')))) AS h FROM clientes WHERE cliente_id IS NOT NULL
  UNION ALL
  SELECT 'pecas', peca_id, md5(concat_ws('|', list_transform(
         [peca_id, nome, categoria, fornecedor, preco_custo, preco_venda, estoque_atual],
         lambda x: coalesce('v' || x, 'n')))) FROM pecas WHERE peca_id IS NOT NULL
  UNION ALL
  SELECT 'ordens', ordem_id, md5(concat_ws('|', list_transform(
         [ordem_id, cliente_id, mecanico, servico, valor_servico, peca_utilizada, valor_peca, data_entrada, data_saida, status, pagamento],
         lambda x: coalesce('v' || x, 'n')))) FROM ordens WHERE ordem_id IS NOT NULL
  UNION ALL
  SELECT 'estoque', mov_id, md5(concat_ws('|', list_transform(
         [mov_id, peca_id, tipo, quantidade, fornecedor, data, responsavel],
         lambda x: coalesce('v' || x, 'n')))) FROM estoque WHERE mov_id IS NOT NULL
)
SELECT tabela, chave, count(*) AS copias, count(DISTINCT h) AS versoes
FROM keyed GROUP BY tabela, chave HAVING count(*) >= 2
