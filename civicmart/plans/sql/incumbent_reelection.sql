-- uses: dim_municipio, stg_eleicoes
WITH races AS (
    SELECT * FROM stg_eleicoes WHERE cargo = 'prefeito'
), winners AS (
    SELECT id_municipio, ano, titulo_eleitoral_candidato AS winner
    FROM races WHERE is_eleito
    QUALIFY row_number() OVER (PARTITION BY id_municipio, ano
                               ORDER BY turno DESC, votos DESC NULLS LAST, sequencial_candidato) = 1
), terms AS (
    SELECT *, lag(winner) OVER past AS outgoing, lag(ano) OVER past AS before_year
    FROM winners
    WINDOW past AS (PARTITION BY id_municipio ORDER BY ano)
), judged AS (
    SELECT m.sigla_uf, t.ano,
           EXISTS (SELECT 1 FROM races r WHERE r.id_municipio = t.id_municipio AND r.ano = t.ano
                   AND r.titulo_eleitoral_candidato = t.outgoing) AS ran,
           coalesce(t.winner = t.outgoing, false) AS won
    FROM terms t JOIN dim_municipio m ON m.id_municipio_ibge = t.id_municipio
    WHERE t.before_year IS NOT NULL
)
SELECT sigla_uf, ano AS ano_eleicao, count(*) AS num_mandatos, count(*) FILTER (ran) AS num_recandidatos,
       count(*) FILTER (won) AS num_reeleitos,
       count(*) FILTER (won) * 100.0::DOUBLE / nullif(count(*) FILTER (ran), 0) AS percentual_reeleitos
FROM judged
GROUP BY sigla_uf, ano
