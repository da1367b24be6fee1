-- uses: get_municipality_map_data
WITH m AS (SELECT * FROM get_municipality_map_data WHERE dependency_ratio IS NOT NULL)
SELECT * FROM (
    SELECT 'maiores' AS lista, row_number() OVER (ORDER BY dependency_ratio DESC, id_municipio) AS posicao,
           id_municipio, nome_municipio, sigla_uf, dependency_ratio AS valor FROM m
) WHERE posicao <= 10
UNION ALL
SELECT * FROM (
    SELECT 'menores' AS lista, row_number() OVER (ORDER BY dependency_ratio ASC, id_municipio) AS posicao, id_municipio,
           nome_municipio, sigla_uf, dependency_ratio AS valor FROM m
) WHERE posicao <= 10
