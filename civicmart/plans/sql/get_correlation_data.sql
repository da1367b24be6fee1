-- uses: dim_municipio
SELECT id_municipio_ibge, nome_municipio, sigla_uf, regiao, porte_municipio, populacao,
       CAST(idhm_2010 AS DOUBLE) AS x_value, CAST(gini_2010 AS DOUBLE) AS y_value
FROM dim_municipio WHERE idhm_2010 IS NOT NULL AND gini_2010 IS NOT NULL
