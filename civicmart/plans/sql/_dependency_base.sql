-- uses: fct_financas_municipais, fct_transferencias_federais, dim_municipio
SELECT f.*, d.sigla_uf AS uf_dim,
       coalesce(t.total_transferencias_federais, 0) AS t_total, t.transferencias_per_capita,
       CAST(coalesce(t.total_transferencias_federais, 0) AS DOUBLE) / CAST(f.receita_liquida AS DOUBLE) * 100 AS ratio,
       CASE WHEN f.populacao > 0 THEN (CAST(f.receita_liquida AS DOUBLE) - CAST(coalesce(t.total_transferencias_federais, 0) AS DOUBLE)) / f.populacao END AS own_pc
FROM fct_financas_municipais f
JOIN dim_municipio d ON d.id_municipio_ibge = f.id_municipio
LEFT JOIN fct_transferencias_federais t ON t.id_municipio = f.id_municipio AND t.ano = f.ano
WHERE f.receita_liquida > 0
