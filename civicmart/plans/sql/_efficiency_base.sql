-- uses: fct_financas_municipais, fct_indicadores_sociais, dim_municipio
WITH b AS (
    SELECT f.id_municipio, f.ano, f.despesa_total_per_capita, f.saldo_fiscal_per_capita, d.sigla_uf, d.regiao,
           d.porte_municipio,
           round(CAST(0.4 AS DECIMAL(2, 1)) * s.idhm + CAST(0.3 AS DECIMAL(2, 1)) * (CAST(1.0 AS DECIMAL(2, 1)) - coalesce(s.ivs, CAST(0.5 AS DECIMAL(2, 1))))
                 + CAST(0.3 AS DECIMAL(2, 1)) * (CAST(1.0 AS DECIMAL(2, 1)) - coalesce(s.indice_gini, CAST(0.5 AS DECIMAL(2, 1)))), 4) AS outcome
    FROM fct_financas_municipais f
    JOIN dim_municipio d ON d.id_municipio_ibge = f.id_municipio
    JOIN fct_indicadores_sociais s ON s.id_municipio = f.id_municipio AND s.ano = 2010
    WHERE f.despesa_paga > 0 AND f.despesa_total_per_capita IS NOT NULL AND s.idhm IS NOT NULL
), p AS (
    SELECT *, round(percent_rank() OVER (PARTITION BY ano ORDER BY outcome) * 100 * 100) / 100 AS outcome_percentile,
           round(percent_rank() OVER (PARTITION BY ano ORDER BY despesa_total_per_capita) * 100 * 100) / 100 AS spend_score,
           CASE WHEN saldo_fiscal_per_capita > 300 THEN 5 WHEN saldo_fiscal_per_capita > 100 THEN 3
                WHEN saldo_fiscal_per_capita > 0 THEN 1 WHEN saldo_fiscal_per_capita > -100 THEN -1
                WHEN saldo_fiscal_per_capita > -300 THEN -3 ELSE -5 END AS fiscal_modifier
    FROM b
)
SELECT *, round((outcome_percentile - spend_score + 50) * 100) / 100 AS efficiency_index_raw,
       round((outcome_percentile - spend_score + 50) * 100) / 100 + fiscal_modifier AS score
FROM p
