-- uses: dim_municipio
SELECT regiao, count(*) AS num_municipios, sum(populacao) AS total_populacao, avg(CAST(idhm_2010 AS DOUBLE)) AS avg_idhm,
       min(idhm_2010) AS min_idhm, max(idhm_2010) AS max_idhm, avg(CAST(ivs_2010 AS DOUBLE)) AS avg_ivs,
       avg(CAST(gini_2010 AS DOUBLE)) AS avg_gini, avg(CAST(esperanca_vida_2010 AS DOUBLE)) AS avg_esperanca_vida
FROM dim_municipio GROUP BY regiao
