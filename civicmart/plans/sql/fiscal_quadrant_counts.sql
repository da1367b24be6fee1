-- uses: get_dependency_vs_efficiency
SELECT quadrante, count(*) AS num_municipios, sum(populacao) AS populacao_total,
       count(*) * 100.0 / (SELECT count(*) FROM get_dependency_vs_efficiency) AS percentual
FROM get_dependency_vs_efficiency GROUP BY quadrante
