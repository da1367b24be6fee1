-- uses: dim_municipio
SELECT sk_municipio, id_municipio_ibge, nome_municipio, sigla_uf, regiao, populacao, porte_municipio, idhm_2010, faixa_idhm,
       ivs_2010, faixa_ivs, gini_2010, renda_per_capita_2010, esperanca_vida_2010
FROM dim_municipio WHERE id_municipio_ibge = '3500001'
