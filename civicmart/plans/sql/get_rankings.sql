-- uses: dim_municipio
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY idhm_2010 DESC, id_municipio_ibge) AS posicao, id_municipio_ibge, nome_municipio,
           sigla_uf, regiao, CAST(idhm_2010 AS DOUBLE) AS valor
    FROM dim_municipio WHERE idhm_2010 IS NOT NULL
) WHERE posicao <= 100
