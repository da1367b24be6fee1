-- uses: fct_transferencias_federais
SELECT ano, fpm_value, fundeb_value, sus_transfers, total_transferencias_federais, fpm_share_pct, fundeb_share_pct,
       sus_share_pct
FROM fct_transferencias_federais
WHERE id_municipio = '3500001'
