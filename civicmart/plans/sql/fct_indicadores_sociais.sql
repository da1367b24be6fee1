-- uses: stg_idhm, dim_municipio
SELECT d.sk_municipio, s.ano AS sk_ano, s.id_municipio, s.ano, s.idhm, s.idhm_educacao, s.idhm_longevidade, s.idhm_renda, s.idhm_subescolaridade, s.idhm_subfrequencia, s.esperanca_vida, s.taxa_envelhecimento, s.taxa_analfabetismo_18_mais, s.taxa_fundamental_completo, s.taxa_medio_completo, s.renda_per_capita, s.indice_gini, s.taxa_pobreza, s.ivs, s.ivs_infraestrutura, s.ivs_capital_humano, s.ivs_renda_trabalho, s.taxa_desemprego, s.taxa_informalidade, s.taxa_energia_eletrica, s.taxa_sem_saneamento,
       CAST(s.idhm * 100 AS DECIMAL(8, 2)) AS idhm_percentual, CAST(s.ivs * 100 AS DECIMAL(8, 2)) AS ivs_percentual
FROM stg_idhm s JOIN dim_municipio d ON d.id_municipio_ibge = s.id_municipio
WHERE s.ano BETWEEN 1990 AND 2030
