-- uses: _dependency_scored
SELECT id_municipio, ano, receita_liquida - t_total AS receita_propria,
       CASE WHEN populacao > 0 THEN round(CAST(receita_liquida - t_total AS DOUBLE) / populacao * 100) / 100 END AS receita_propria_per_capita,
       dependency_ratio,
       round(CAST(receita_liquida - t_total AS DOUBLE) / CAST(receita_liquida AS DOUBLE) * 100 * 100) / 100 AS own_revenue_ratio,
       round(effort * 1000) / 1000 AS revenue_effort_index,
       CASE WHEN median_dependency_ratio_nacional > 0 THEN round(ratio / median_dependency_ratio_nacional * 1000) / 1000 END AS relative_dependency_index,
       CASE WHEN ratio >= 80 THEN 'Extremamente Dependente (80%+)' WHEN ratio >= 60 THEN 'Altamente Dependente (60-80%)'
            WHEN ratio >= 40 THEN 'Moderadamente Dependente (40-60%)' WHEN ratio >= 20 THEN 'Baixa Dependencia (20-40%)'
            ELSE 'Autonomo (<20%)' END AS categoria_dependencia,
       CASE WHEN effort >= 1.5 THEN 'Alto Esforco Arrecadatorio' WHEN effort >= 1 THEN 'Esforco Acima da Media'
            WHEN effort >= 0.5 THEN 'Esforco Abaixo da Media' WHEN effort IS NOT NULL THEN 'Baixo Esforco Arrecadatorio' END
           AS categoria_esforco_arrecadatorio
FROM _dependency_scored
WHERE dependency_ratio <= 100
