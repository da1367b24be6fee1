-- uses: _dependency_base, dependency_national_medians
SELECT b.*, m.median_receita_propria_pc_nacional, m.median_dependency_ratio_nacional,
       CASE WHEN m.median_receita_propria_pc_nacional > 0 THEN b.own_pc / m.median_receita_propria_pc_nacional END AS effort,
       round(b.ratio * 100) / 100 AS dependency_ratio
FROM _dependency_base b LEFT JOIN dependency_national_medians m ON m.ano = b.ano
