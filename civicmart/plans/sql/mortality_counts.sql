SELECT ano, id_municipio, causa_basica_categoria, count(*) AS obitos,
       count(*) FILTER (WHERE idade_obito_anos < 1) AS obitos_infantis,
       count(*) FILTER (WHERE idade_obito_anos < 5) AS obitos_menores_5
FROM registros_obito
WHERE ano >= 1996
GROUP BY ano, id_municipio, causa_basica_categoria
