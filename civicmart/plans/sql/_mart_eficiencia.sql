-- uses: efficiency_scores, _efficiency_base, dim_municipio
SELECT s.*, b.despesa_total_per_capita, d.nome_municipio, d.sigla_uf, d.regiao
FROM efficiency_scores s
JOIN _efficiency_base b ON b.id_municipio = s.id_municipio AND b.ano = s.ano
JOIN dim_municipio d ON d.id_municipio_ibge = s.id_municipio
