-- Cleaned customers: cast, keep the first row per id, validate, tidy.
SELECT cliente_id, trim(upper(nome), ' ') AS nome, cpf, telefone, email,
       trim(array_to_string(list_transform(string_split(lower(cidade), ' '),
            lambda w: upper(w[1:1]) || w[2:]), ' '), ' ') AS cidade,
       trim(upper(estado), ' ') AS estado, marca_veiculo, modelo_veiculo,
       ano_veiculo, placa, data_cadastro
FROM (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY
      nome ASC NULLS LAST, cpf ASC NULLS LAST, telefone ASC NULLS LAST, email ASC NULLS LAST,
      cidade ASC NULLS LAST, estado ASC NULLS LAST, marca_veiculo ASC NULLS LAST,
      modelo_veiculo ASC NULLS LAST, ano_veiculo ASC NULLS LAST, placa ASC NULLS LAST,
      data_cadastro ASC NULLS LAST, raw_ano ASC NULLS LAST, raw_data ASC NULLS LAST) AS rn
  FROM (
    SELECT cliente_id, nome, cpf, telefone, email, cidade, estado, marca_veiculo, modelo_veiculo,
      CASE WHEN regexp_full_match(trim(ano_veiculo, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(trunc(try_cast(trim(ano_veiculo, ' ') AS DECIMAL(38,10))) AS INTEGER) END AS ano_veiculo,
      placa,
      CASE WHEN regexp_full_match(data_cadastro, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(data_cadastro AS DATE) END AS data_cadastro,
      ano_veiculo AS raw_ano, data_cadastro AS raw_data
    FROM clientes
  )
)
WHERE rn = 1 AND cliente_id IS NOT NULL AND nome IS NOT NULL AND ano_veiculo BETWEEN 1990 AND 2025
