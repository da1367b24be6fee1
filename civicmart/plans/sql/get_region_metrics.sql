-- uses: get_municipality_map_data
SELECT regiao, count(*) AS num_municipios, avg(dependency_ratio) AS dependency_ratio,
       avg(own_revenue_ratio) AS own_revenue_ratio, avg(revenue_effort_index) AS revenue_effort_index,
       avg(transferencias_per_capita) AS transferencias_per_capita, avg(efficiency_index) AS efficiency_index,
       avg(despesa_total_per_capita) AS despesa_total_per_capita, avg(CAST(social_outcome_score AS DOUBLE)) AS social_outcome_score,
       sum(populacao) AS populacao_total
FROM get_municipality_map_data GROUP BY regiao
