-- uses: _mart_dependencia
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY dependency_ratio ASC, id_municipio) AS posicao, id_municipio, nome_municipio,
           sigla_uf, dependency_ratio, categoria_dependencia
    FROM _mart_dependencia WHERE ano = (SELECT max(ano) FROM _mart_dependencia)
) WHERE posicao <= 20
