-- uses: _mart_eficiencia
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY efficiency_index DESC, id_municipio) AS posicao, id_municipio, nome_municipio,
           sigla_uf, efficiency_index, social_outcome_score, categoria_eficiencia
    FROM _mart_eficiencia WHERE ano = (SELECT max(ano) FROM _mart_eficiencia)
) WHERE posicao <= 20
