-- uses: stg_municipios, stg_populacao, stg_idhm
WITH pop AS (
    SELECT id_municipio, populacao, ano FROM stg_populacao WHERE ano = (SELECT max(ano) FROM stg_populacao)
), base AS (
    SELECT * FROM stg_idhm WHERE ano = 2010
)
SELECT
    md5(m.id_municipio_ibge) AS sk_municipio, m.id_municipio_ibge, m.id_municipio_tse, m.id_municipio_6,
    m.id_municipio_rf, m.id_municipio_bcb, m.nome_municipio, m.sigla_uf, m.nome_uf, m.regiao, m.mesorregiao,
    m.microrregiao, m.id_regiao_imediata, m.nome_regiao_imediata, m.id_regiao_intermediaria,
    m.nome_regiao_intermediaria, m.id_regiao_metropolitana, m.nome_regiao_metropolitana, m.is_capital,
    m.is_amazonia_legal, m.centroide, m.ddd, p.populacao, p.ano AS ano_populacao,
    CASE WHEN p.populacao < 5000 THEN 'Micro (< 5k)' WHEN p.populacao < 20000 THEN 'Pequeno (5k-20k)'
         WHEN p.populacao < 100000 THEN 'Médio (20k-100k)' WHEN p.populacao < 500000 THEN 'Grande (100k-500k)'
         ELSE 'Metrópole (500k+)' END AS porte_municipio,
    b.idhm AS idhm_2010, b.idhm_educacao, b.idhm_longevidade, b.idhm_renda,
    CASE WHEN b.idhm >= 0.8 THEN 'Muito Alto' WHEN b.idhm >= 0.7 THEN 'Alto' WHEN b.idhm >= 0.6 THEN 'Médio'
         WHEN b.idhm >= 0.5 THEN 'Baixo' ELSE 'Muito Baixo' END AS faixa_idhm,
    b.ivs AS ivs_2010,
    CASE WHEN b.ivs <= 0.2 THEN 'Muito Baixa' WHEN b.ivs <= 0.3 THEN 'Baixa' WHEN b.ivs <= 0.4 THEN 'Média'
         WHEN b.ivs <= 0.5 THEN 'Alta' ELSE 'Muito Alta' END AS faixa_ivs,
    b.indice_gini AS gini_2010, b.renda_per_capita AS renda_per_capita_2010, b.esperanca_vida AS esperanca_vida_2010
FROM stg_municipios m
LEFT JOIN pop p ON p.id_municipio = m.id_municipio_ibge
LEFT JOIN base b ON b.id_municipio = m.id_municipio_ibge
