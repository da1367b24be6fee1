-- uses: _mart_dependencia, _mart_eficiencia
SELECT d.id_municipio, d.nome_municipio, d.sigla_uf, d.regiao, d.populacao, d.idhm_2010, d.dependency_ratio,
       e.efficiency_index,
       CASE WHEN d.dependency_ratio >= 50 AND e.efficiency_index >= 50 THEN 'Dependente Eficiente'
            WHEN d.dependency_ratio >= 50 THEN 'Dependente Ineficiente'
            WHEN e.efficiency_index >= 50 THEN 'Autonomo Eficiente'
            ELSE 'Autonomo Ineficiente' END AS quadrante
FROM _mart_dependencia d
JOIN _mart_eficiencia e ON e.id_municipio = d.id_municipio AND e.ano = d.ano
WHERE d.ano = (SELECT max(ano) FROM _mart_dependencia)
