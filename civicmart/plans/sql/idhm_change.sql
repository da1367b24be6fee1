-- uses: fct_indicadores_sociais
WITH g AS (
    SELECT id_municipio, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano,
           arg_min(coalesce(CAST(idhm AS DOUBLE), 0.0), ano) AS idhm_inicial,
           arg_max(coalesce(CAST(idhm AS DOUBLE), 0.0), ano) AS idhm_final
    FROM fct_indicadores_sociais GROUP BY id_municipio HAVING count(*) >= 2
)
SELECT *, idhm_final - idhm_inicial AS variacao,
       CASE WHEN idhm_inicial = 0 THEN 0.0 ELSE (idhm_final - idhm_inicial) / idhm_inicial * 100 END AS variacao_percentual
FROM g
