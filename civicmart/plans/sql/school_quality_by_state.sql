-- uses: stg_ideb, dim_municipio
SELECT d.sigla_uf, s.ano, s.anos_escolares, count(*) AS num_municipios, avg(CAST(s.ideb AS DOUBLE)) AS ideb_medio,
       count(*) FILTER (WHERE s.atingiu_meta) * 100.0 / count(*) AS pct_atingiu_meta
FROM stg_ideb s JOIN dim_municipio d ON d.id_municipio_ibge = s.id_municipio
GROUP BY d.sigla_uf, s.ano, s.anos_escolares
