-- uses: dependency_indices, _dependency_scored, dim_municipio
SELECT i.*, s.populacao, s.transferencias_per_capita, d.nome_municipio, d.sigla_uf, d.regiao, d.idhm_2010
FROM dependency_indices i
JOIN _dependency_scored s ON s.id_municipio = i.id_municipio AND s.ano = i.ano
JOIN dim_municipio d ON d.id_municipio_ibge = i.id_municipio
