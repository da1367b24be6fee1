-- uses: dim_municipio
SELECT regiao, avg(CAST(idhm_2010 AS DOUBLE)) AS media, min(CAST(idhm_2010 AS DOUBLE)) AS minimo,
       max(CAST(idhm_2010 AS DOUBLE)) AS maximo, stddev_samp(CAST(idhm_2010 AS DOUBLE)) AS desvio_padrao,
       count(idhm_2010) AS num_municipios
FROM dim_municipio WHERE idhm_2010 IS NOT NULL GROUP BY regiao
