-- uses: fct_transferencias_federais, dim_municipio
SELECT d.regiao, count(*) AS num_municipios, avg(t.transferencias_per_capita) AS avg_transfer_per_capita,
       avg(t.fpm_share_pct) AS avg_fpm_share, avg(t.fundeb_share_pct) AS avg_fundeb_share, avg(t.sus_share_pct) AS avg_sus_share
FROM fct_transferencias_federais t JOIN dim_municipio d ON d.id_municipio_ibge = t.id_municipio
WHERE t.ano = (SELECT max(ano) FROM fct_transferencias_federais)
GROUP BY d.regiao
