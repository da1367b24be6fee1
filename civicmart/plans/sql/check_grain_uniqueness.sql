SELECT 'municipio' AS table_name, coalesce(id_municipio, '') AS chave, count(*) AS ocorrencias FROM municipio GROUP BY id_municipio HAVING count(*) > 1
UNION ALL SELECT 'populacao', coalesce(id_municipio, '') || '|' || coalesce(CAST(ano AS VARCHAR), ''), count(*) FROM populacao GROUP BY id_municipio, ano HAVING count(*) > 1
UNION ALL SELECT 'resultados_candidato_municipio', coalesce(sequencial_candidato, '') || '|' || coalesce(CAST(turno AS VARCHAR), ''), count(*) FROM resultados_candidato_municipio GROUP BY sequencial_candidato, turno HAVING count(*) > 1
UNION ALL SELECT 'candidatos', coalesce(sequencial, ''), count(*) FROM candidatos GROUP BY sequencial HAVING count(*) > 1
UNION ALL SELECT 'ideb_municipio', coalesce(id_municipio, '') || '|' || coalesce(CAST(ano AS VARCHAR), '') || '|' || coalesce(rede, '') || '|' || coalesce(anos_escolares, ''), count(*) FROM ideb_municipio GROUP BY id_municipio, ano, rede, anos_escolares HAVING count(*) > 1
