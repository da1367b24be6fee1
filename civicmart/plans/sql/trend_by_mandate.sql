-- uses: _mart_dependencia, dim_mandato_prefeito
SELECT d.id_municipio, d.ano, d.dependency_ratio, d.own_revenue_ratio,
       arg_max(m.ano_eleicao, m.ano_eleicao) AS ano_eleicao, arg_max(m.nome_urna_candidato, m.ano_eleicao) AS nome_urna_candidato,
       arg_max(m.partido_vencedor, m.ano_eleicao) AS partido_vencedor
FROM _mart_dependencia d
LEFT JOIN dim_mandato_prefeito m ON m.id_municipio = d.id_municipio AND d.ano BETWEEN m.ano_inicio_mandato AND m.ano_fim_mandato
GROUP BY d.id_municipio, d.ano, d.dependency_ratio, d.own_revenue_ratio
