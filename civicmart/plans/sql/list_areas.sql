-- uses: dim_municipio
SELECT DISTINCT 'regiao' AS level, regiao AS value FROM dim_municipio WHERE regiao IS NOT NULL
UNION
SELECT DISTINCT 'sigla_uf', sigla_uf FROM dim_municipio WHERE sigla_uf IS NOT NULL
