-- uses: dim_mandato_prefeito, dim_municipio
SELECT d.sigla_uf, m.ano_eleicao, m.nivel_competicao, count(*) AS num_mandatos, avg(m.percentual_vencedor) AS percentual_medio,
       count(*) FILTER (WHERE m.is_continuidade_partidaria) AS num_continuidade
FROM dim_mandato_prefeito m JOIN dim_municipio d ON d.id_municipio_ibge = m.id_municipio
GROUP BY d.sigla_uf, m.ano_eleicao, m.nivel_competicao
