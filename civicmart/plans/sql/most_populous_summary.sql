-- uses: get_municipality_map_data
WITH t AS (SELECT * FROM get_municipality_map_data ORDER BY populacao DESC NULLS LAST, id_municipio LIMIT 500)
SELECT count(*) AS num_municipios, avg(efficiency_index) AS media, min(efficiency_index) AS minimo,
       max(efficiency_index) AS maximo
FROM t
