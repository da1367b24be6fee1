-- uses: dim_municipio, mortality_counts
SELECT m.sigla_uf, d.ano, d.causa_basica_categoria, sum(d.obitos)::BIGINT AS obitos,
       sum(d.obitos_infantis)::BIGINT AS obitos_infantis,
       sum(d.obitos_infantis)::DOUBLE / sum(d.obitos) * 100 AS percentual_infantil
FROM mortality_counts d LEFT JOIN dim_municipio m ON m.id_municipio_ibge = d.id_municipio
GROUP BY m.sigla_uf, d.ano, d.causa_basica_categoria
