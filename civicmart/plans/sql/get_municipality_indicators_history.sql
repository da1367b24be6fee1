-- uses: fct_indicadores_sociais
SELECT ano, idhm, idhm_educacao, idhm_longevidade, idhm_renda, ivs, indice_gini, esperanca_vida, renda_per_capita, taxa_pobreza
FROM fct_indicadores_sociais WHERE id_municipio = '3500001'
