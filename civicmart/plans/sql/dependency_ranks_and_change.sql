-- uses: _dependency_scored
WITH r AS (
    SELECT id_municipio, ano, dependency_ratio,
           lag(dependency_ratio) OVER (PARTITION BY id_municipio ORDER BY ano) AS dependency_ratio_ano_anterior,
           rank() OVER (PARTITION BY ano ORDER BY ratio ASC) AS ranking_dependency_nacional,
           rank() OVER (PARTITION BY ano, uf_dim ORDER BY ratio ASC) AS ranking_dependency_uf,
           rank() OVER (PARTITION BY ano ORDER BY effort DESC NULLS LAST) AS ranking_esforco_nacional
    FROM _dependency_scored
)
SELECT id_municipio, ano, dependency_ratio_ano_anterior, dependency_ratio - dependency_ratio_ano_anterior AS delta_dependency_ratio,
       ranking_dependency_nacional, ranking_dependency_uf, ranking_esforco_nacional
FROM r
WHERE dependency_ratio <= 100
