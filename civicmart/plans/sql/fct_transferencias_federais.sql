-- uses: stg_transferencias, stg_populacao, dim_municipio
WITH w AS (
    SELECT id_municipio, ano, min(sigla_uf) AS sigla_uf,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'FPM'), 0) AS fpm_value,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'FUNDEB'), 0) AS fundeb_value,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'SUS'), 0) AS sus_transfers,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'ITR'), 0) AS itr_value,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'IPI_EXPORTACAO'), 0) AS ipi_exportacao_value,
           coalesce(sum(valor_total) FILTER (WHERE tipo_transferencia = 'OUTRAS_FEDERAIS'), 0) AS outras_federais,
           sum(valor_total) AS total_transferencias_federais, sum(num_contas) AS total_contas_agregadas
    FROM stg_transferencias GROUP BY id_municipio, ano
), f AS (
    SELECT d.sk_municipio, w.*, coalesce(p.populacao, d.populacao) AS populacao
    FROM w JOIN dim_municipio d ON d.id_municipio_ibge = w.id_municipio
    LEFT JOIN stg_populacao p ON p.id_municipio = w.id_municipio AND p.ano = w.ano
    WHERE w.ano BETWEEN 1990 AND 2030
)
SELECT sk_municipio, ano AS sk_ano, id_municipio, ano, sigla_uf, fpm_value, fundeb_value, sus_transfers, itr_value,
       ipi_exportacao_value, outras_federais, total_transferencias_federais,
       CASE WHEN total_transferencias_federais > 0 THEN round(CAST(fpm_value AS DOUBLE) / CAST(total_transferencias_federais AS DOUBLE) * 100 * 100) / 100 END AS fpm_share_pct,
       CASE WHEN total_transferencias_federais > 0 THEN round(CAST(fundeb_value AS DOUBLE) / CAST(total_transferencias_federais AS DOUBLE) * 100 * 100) / 100 END AS fundeb_share_pct,
       CASE WHEN total_transferencias_federais > 0 THEN round(CAST(sus_transfers AS DOUBLE) / CAST(total_transferencias_federais AS DOUBLE) * 100 * 100) / 100 END AS sus_share_pct,
       CASE WHEN populacao > 0 THEN round(CAST(total_transferencias_federais AS DOUBLE) / populacao * 100) / 100 END AS transferencias_per_capita,
       CASE WHEN populacao > 0 THEN round(CAST(fpm_value AS DOUBLE) / populacao * 100) / 100 END AS fpm_per_capita,
       CASE WHEN populacao > 0 THEN round(CAST(fundeb_value AS DOUBLE) / populacao * 100) / 100 END AS fundeb_per_capita,
       CASE WHEN populacao > 0 THEN round(CAST(sus_transfers AS DOUBLE) / populacao * 100) / 100 END AS sus_per_capita,
       populacao, total_contas_agregadas
FROM f
