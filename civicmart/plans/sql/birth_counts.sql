SELECT id_municipio_nascimento AS id_municipio, CAST(ano AS INTEGER) AS ano, count(*) AS nascidos_vivos
FROM registros_nascimento
WHERE ano >= 1996
GROUP BY id_municipio_nascimento, CAST(ano AS INTEGER)
