-- uses: fct_financas_municipais, dim_municipio
SELECT f.id_municipio, d.nome_municipio, d.sigla_uf, f.ano, f.despesa_empenhada, f.despesa_paga, f.receita_bruta,
       f.receita_liquida, f.saldo_fiscal, f.taxa_execucao_percentual, f.populacao, f.despesa_total_per_capita,
       f.receita_total_per_capita
FROM fct_financas_municipais f JOIN dim_municipio d ON d.id_municipio_ibge = f.id_municipio
