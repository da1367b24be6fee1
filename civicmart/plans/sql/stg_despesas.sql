SELECT
    CAST(ano AS INTEGER) AS ano, id_municipio, upper(sigla_uf) AS sigla_uf, estagio AS estagio_original,
    coalesce(estagio_bd, estagio) AS estagio, portaria, conta AS conta_original, id_conta_bd, conta_bd AS conta,
    CAST(valor AS DECIMAL(18, 2)) AS valor,
    CASE
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%empenhadas%' THEN 'empenhado'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%liquidadas%' THEN 'liquidado'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%pagas%' THEN 'pago'
        WHEN lower(coalesce(estagio_bd, estagio)) LIKE '%restos%processados%' THEN 'restos_a_pagar'
        ELSE 'outro'
    END AS tipo_estagio
FROM municipio_despesas_funcao
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND valor IS NOT NULL
