-- uses: fct_indicadores_sociais, dim_municipio
SELECT s.id_municipio, s.ano, d.nome_municipio, d.sigla_uf, d.regiao, d.populacao, s.idhm, s.idhm_educacao,
       s.idhm_longevidade, s.idhm_renda, s.ivs, s.indice_gini, s.esperanca_vida, s.renda_per_capita, s.taxa_pobreza
FROM fct_indicadores_sociais s JOIN dim_municipio d ON d.id_municipio_ibge = s.id_municipio
WHERE s.ano = 2010
