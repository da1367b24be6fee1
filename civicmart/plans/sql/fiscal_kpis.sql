-- uses: get_fiscal_comparison_by_region
SELECT sum(num_municipios) AS total_municipios, avg(avg_dependency) AS avg_dependency, avg(avg_efficiency) AS avg_efficiency,
       avg(avg_own_revenue) AS avg_own_revenue
FROM get_fiscal_comparison_by_region
