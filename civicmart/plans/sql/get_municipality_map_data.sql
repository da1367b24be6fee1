-- uses: _mart_dependencia, _mart_eficiencia
SELECT d.id_municipio, d.nome_municipio, d.sigla_uf, d.regiao, d.populacao, d.dependency_ratio, d.own_revenue_ratio,
       d.revenue_effort_index, d.transferencias_per_capita, d.categoria_dependencia, e.efficiency_index,
       e.despesa_total_per_capita, e.social_outcome_score, e.categoria_eficiencia
FROM _mart_dependencia d
LEFT JOIN _mart_eficiencia e ON e.id_municipio = d.id_municipio AND e.ano = d.ano
WHERE d.ano = (SELECT max(ano) FROM _mart_dependencia)
