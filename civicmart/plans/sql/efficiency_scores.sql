-- uses: _efficiency_base
SELECT id_municipio, ano, CAST(outcome * 100 AS DECIMAL(10, 2)) AS social_outcome_score, outcome_percentile, spend_score,
       efficiency_index_raw, fiscal_modifier, round(least(greatest(score, 0), 100) * 100) / 100 AS efficiency_index,
       CASE WHEN score >= 65 THEN 'Alta Eficiencia' WHEN score >= 50 THEN 'Eficiencia Moderada'
            WHEN score >= 35 THEN 'Baixa Eficiencia' ELSE 'Ineficiente' END AS categoria_eficiencia
FROM _efficiency_base
