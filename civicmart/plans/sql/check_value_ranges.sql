SELECT 'populacao' AS table_name, 'ano' AS column_name, 1991.0 AS minimo, 2030.0 AS maximo, count(*) FILTER (WHERE ano < 1991 OR ano > 2030) AS violacoes FROM populacao
UNION ALL SELECT 'populacao', 'populacao', 100, 15000000, count(*) FILTER (WHERE populacao < 100 OR populacao > 15000000) FROM populacao
UNION ALL SELECT 'idhm', 'idhm', 0, 1, count(*) FILTER (WHERE idhm < 0 OR idhm > 1) FROM idhm
UNION ALL SELECT 'idhm', 'idhm_e', 0, 1, count(*) FILTER (WHERE idhm_e < 0 OR idhm_e > 1) FROM idhm
UNION ALL SELECT 'idhm', 'idhm_l', 0, 1, count(*) FILTER (WHERE idhm_l < 0 OR idhm_l > 1) FROM idhm
UNION ALL SELECT 'idhm', 'idhm_r', 0, 1, count(*) FILTER (WHERE idhm_r < 0 OR idhm_r > 1) FROM idhm
UNION ALL SELECT 'idhm', 'ivs', 0, 1, count(*) FILTER (WHERE ivs < 0 OR ivs > 1) FROM idhm
UNION ALL SELECT 'idhm', 'indice_gini', 0, 1, count(*) FILTER (WHERE indice_gini < 0 OR indice_gini > 1) FROM idhm
UNION ALL SELECT 'idhm', 'expectativa_vida', 40, 90, count(*) FILTER (WHERE expectativa_vida < 40 OR expectativa_vida > 90) FROM idhm
UNION ALL SELECT 'idhm', 'renda_per_capita', 0, 10000, count(*) FILTER (WHERE renda_per_capita < 0 OR renda_per_capita > 10000) FROM idhm
UNION ALL SELECT 'resultados_candidato_municipio', 'turno', 1, 2, count(*) FILTER (WHERE turno < 1 OR turno > 2) FROM resultados_candidato_municipio
UNION ALL SELECT 'resultados_candidato_municipio', 'votos', 0, 10000000, count(*) FILTER (WHERE votos < 0 OR votos > 10000000) FROM resultados_candidato_municipio
UNION ALL SELECT 'ideb_municipio', 'ano', 2005, 2030, count(*) FILTER (WHERE ano < 2005 OR ano > 2030) FROM ideb_municipio
UNION ALL SELECT 'ideb_municipio', 'ideb', 0, 10, count(*) FILTER (WHERE ideb < 0 OR ideb > 10) FROM ideb_municipio
UNION ALL SELECT 'ideb_municipio', 'taxa_aprovacao', 0, 100, count(*) FILTER (WHERE taxa_aprovacao < 0 OR taxa_aprovacao > 100) FROM ideb_municipio
