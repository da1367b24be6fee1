WITH d AS (
    SELECT id_municipio, CAST(ano AS INTEGER) AS ano, count(*) FILTER (WHERE idade_obito_anos < 1) AS obitos_infantis
    FROM registros_obito WHERE ano >= 1996 AND id_municipio IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT id_municipio_nascimento AS id_municipio, CAST(ano AS INTEGER) AS ano, count(*) AS nascidos_vivos
    FROM registros_nascimento WHERE ano >= 1996 AND id_municipio_nascimento IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(d.id_municipio, b.id_municipio) AS id_municipio, coalesce(d.ano, b.ano) AS ano,
       coalesce(d.obitos_infantis, 0) AS obitos_infantis, coalesce(b.nascidos_vivos, 0) AS nascidos_vivos,
       CASE WHEN coalesce(b.nascidos_vivos, 0) <> 0
            THEN coalesce(d.obitos_infantis, 0) / b.nascidos_vivos * 1000 END AS taxa_mortalidade_infantil
FROM d FULL OUTER JOIN b ON d.id_municipio = b.id_municipio AND d.ano = b.ano
