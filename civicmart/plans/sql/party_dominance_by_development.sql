-- uses: dim_municipio, dim_mandato_prefeito
WITH placed AS (
    SELECT id_municipio_ibge,
           5 * (row_number() OVER (ORDER BY idhm_2010, id_municipio_ibge) - 1) // count(*) OVER () + 1 AS quintil
    FROM dim_municipio WHERE idhm_2010 IS NOT NULL
), counted AS (
    SELECT t.ano_eleicao, p.quintil, t.partido_vencedor, count(*) AS num_mandatos
    FROM dim_mandato_prefeito t JOIN placed p ON p.id_municipio_ibge = t.id_municipio
    GROUP BY ALL
)
SELECT ano_eleicao, quintil, partido_vencedor, num_mandatos,
       num_mandatos * 100.0::DOUBLE / sum(num_mandatos) OVER (PARTITION BY ano_eleicao, quintil) AS percentual,
       rank() OVER (PARTITION BY ano_eleicao, quintil ORDER BY num_mandatos DESC) AS posicao
FROM counted
