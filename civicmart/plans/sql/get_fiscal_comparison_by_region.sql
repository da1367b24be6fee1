-- uses: get_municipality_map_data
SELECT regiao, count(*) AS num_municipios, avg(dependency_ratio) AS avg_dependency, min(dependency_ratio) AS min_dependency,
       max(dependency_ratio) AS max_dependency, avg(efficiency_index) AS avg_efficiency, min(efficiency_index) AS min_efficiency,
       max(efficiency_index) AS max_efficiency, avg(own_revenue_ratio) AS avg_own_revenue
FROM get_municipality_map_data GROUP BY regiao
