SELECT
    CAST(ano AS INTEGER) AS ano, id_municipio, upper(sigla_uf) AS sigla_uf, estagio AS estagio_original,
    coalesce(estagio_bd, estagio) AS estagio, portaria, conta AS conta_original, id_conta_bd, conta_bd AS conta,
    CAST(valor AS DECIMAL(18, 2)) AS valor,
    CASE
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%brutas%realizadas%' THEN 'receita_bruta'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%fundeb%' THEN 'deducao_fundeb'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%transfer%ncias%constitucionais%' THEN 'deducao_transferencias'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%dedu%' THEN 'outras_deducoes'
        ELSE 'outro'
    END AS tipo_receita,
    coalesce(lower(coalesce(estagio_bd, estagio)) LIKE '%dedu%', false) AS is_deducao
FROM municipio_receitas_orcamentarias
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND valor IS NOT NULL
