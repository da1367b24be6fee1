-- uses: dim_municipio
SELECT count(*) AS total_municipios, count(DISTINCT sigla_uf) AS total_estados, sum(populacao) AS total_populacao,
       avg(CAST(idhm_2010 AS DOUBLE)) AS avg_idhm
FROM dim_municipio
