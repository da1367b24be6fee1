WITH lines AS (
    SELECT
        id_municipio, CAST(ano AS INTEGER) AS ano, upper(sigla_uf) AS sigla_uf, CAST(valor AS DECIMAL(18, 2)) AS valor,
        CASE
            WHEN lower(conta_bd) LIKE lower('%Fundo de Participa%o dos Munic%pios%FPM%')
              OR lower(conta_bd) LIKE lower('%Cota-Parte do Fundo de Participa%o dos Munic%pios%')
              OR id_conta_bd LIKE '1.1.7.1.1.51%' THEN 'FPM'
            WHEN lower(conta_bd) LIKE lower('%FUNDEB%')
              OR lower(conta_bd) LIKE lower('%Fundo de Manuten%o e Desenvolvimento da Educa%o B%sica%')
              OR lower(conta_bd) LIKE lower('%Fundo de Manuten%o e Desenvolvimento do Ensino Fundamental%')
              OR id_conta_bd LIKE '1.1.7.2.4%' THEN 'FUNDEB'
            WHEN lower(conta_bd) LIKE lower('%Sistema%nico de Sa%de%SUS%')
              OR lower(conta_bd) LIKE lower('%Recursos do SUS%')
              OR lower(conta_bd) LIKE lower('%Transfer%ncia%SUS%')
              OR id_conta_bd LIKE '1.1.7.1.3.3%' THEN 'SUS'
            WHEN lower(conta_bd) LIKE lower('%ITR%')
              OR lower(conta_bd) LIKE lower('%Imposto sobre a Propriedade Territorial Rural%')
              OR id_conta_bd LIKE '1.1.7.1.1.53%' THEN 'ITR'
            WHEN lower(conta_bd) LIKE lower('%IPI%Export%')
              OR lower(conta_bd) LIKE lower('%Ressarcimento%Lei Kandir%')
              OR id_conta_bd LIKE '1.1.7.1.1.52%' THEN 'IPI_EXPORTACAO'
            WHEN lower(conta_bd) LIKE lower('%Transfer%ncias da Uni%o%')
              OR lower(conta_bd) LIKE lower('%Transfer%ncias%Governo Federal%')
              OR id_conta_bd LIKE '1.1.7.1%' OR id_conta_bd LIKE '1.1.7.2%' THEN 'OUTRAS_FEDERAIS'
        END AS tipo_transferencia
    FROM municipio_receitas_orcamentarias
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND valor > 0
      AND (estagio_bd IS NULL OR lower(estagio_bd) LIKE '%brutas%realizadas%')
)
SELECT id_municipio, ano, min(sigla_uf) AS sigla_uf, tipo_transferencia, sum(valor) AS valor_total,
       count(*) AS num_contas
FROM lines
WHERE tipo_transferencia IS NOT NULL
GROUP BY id_municipio, ano, tipo_transferencia
