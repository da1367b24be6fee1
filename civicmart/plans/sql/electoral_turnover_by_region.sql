-- uses: dim_municipio, dim_mandato_prefeito
WITH terms AS (
    SELECT m.regiao, t.ano_eleicao, t.partido_vencedor,
           lag(t.partido_vencedor) OVER past AS before_party, lag(t.ano_eleicao) OVER past AS before_year
    FROM dim_mandato_prefeito t JOIN dim_municipio m ON m.id_municipio_ibge = t.id_municipio
    WINDOW past AS (PARTITION BY t.id_municipio ORDER BY t.ano_eleicao)
)
SELECT regiao, ano_eleicao, count(*) AS num_mandatos, count(before_year) AS num_comparaveis,
       count(*) FILTER (partido_vencedor <> before_party) AS num_mudancas,
       count(*) FILTER (partido_vencedor <> before_party) * 100.0::DOUBLE / nullif(count(before_year), 0)
           AS percentual_mudanca
FROM terms
GROUP BY regiao, ano_eleicao
