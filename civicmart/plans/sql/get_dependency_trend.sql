-- uses: _mart_dependencia
SELECT ano, dependency_ratio, own_revenue_ratio, transferencias_per_capita, receita_propria_per_capita
FROM _mart_dependencia WHERE id_municipio = '3500001'
