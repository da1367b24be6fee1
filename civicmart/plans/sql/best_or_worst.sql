-- uses: dim_municipio
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY ivs_2010 ASC, id_municipio_ibge) AS posicao, id_municipio_ibge, nome_municipio,
           sigla_uf, regiao, CAST(ivs_2010 AS DOUBLE) AS valor
    FROM dim_municipio WHERE ivs_2010 IS NOT NULL
) WHERE posicao <= 50
