-- uses: dim_municipio
SELECT faixa_idhm, count(*) AS num_municipios, sum(populacao) AS populacao_total,
       count(*) * 100.0 / (SELECT count(*) FROM dim_municipio) AS percentual
FROM dim_municipio GROUP BY faixa_idhm
