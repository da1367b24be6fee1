-- uses: dim_municipio, stg_ideb, fct_financas_municipais, efficiency_scores
WITH latest AS (
    SELECT id_municipio, ano, max(ideb) FILTER (anos_escolares = 'iniciais') AS ideb_iniciais,
           max(ideb) FILTER (anos_escolares = 'finais') AS ideb_finais
    FROM stg_ideb WHERE ideb IS NOT NULL
    GROUP BY id_municipio, ano
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC) = 1
)
SELECT l.id_municipio, m.nome_municipio, m.sigla_uf, m.regiao, l.ano, l.ideb_iniciais, l.ideb_finais,
       f.despesa_total_per_capita, e.efficiency_index
FROM latest l
JOIN dim_municipio m ON m.id_municipio_ibge = l.id_municipio
LEFT JOIN fct_financas_municipais f ON f.id_municipio = l.id_municipio AND f.ano = l.ano
LEFT JOIN efficiency_scores e ON e.id_municipio = l.id_municipio AND e.ano = l.ano
