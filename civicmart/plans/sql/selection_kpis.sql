-- uses: dim_municipio
SELECT count(*) AS num_municipios, sum(populacao) AS populacao_total, avg(CAST(idhm_2010 AS DOUBLE)) AS avg_idhm,
       avg(CAST(idhm_educacao AS DOUBLE)) AS avg_idhm_educacao, avg(CAST(idhm_longevidade AS DOUBLE)) AS avg_idhm_longevidade,
       avg(CAST(idhm_renda AS DOUBLE)) AS avg_idhm_renda, avg(CAST(gini_2010 AS DOUBLE)) AS avg_gini,
       avg(CAST(esperanca_vida_2010 AS DOUBLE)) AS avg_esperanca_vida
FROM dim_municipio
