-- uses: stg_eleicoes
WITH people AS (
    SELECT DISTINCT sequencial, upper(sigla_uf) AS sigla_uf, ano, genero, idade
    FROM candidatos WHERE cargo = 'prefeito' AND sequencial IS NOT NULL
), elected AS (
    SELECT DISTINCT sequencial_candidato FROM stg_eleicoes WHERE is_eleito
)
SELECT p.sigla_uf, p.ano, p.genero, count(*) AS num_candidaturas, count(e.sequencial_candidato) AS num_eleitos,
       count(e.sequencial_candidato) * 100.0::DOUBLE / count(*) AS percentual_eleitos, avg(p.idade) AS idade_media
FROM people p LEFT JOIN elected e ON e.sequencial_candidato = p.sequencial
GROUP BY p.sigla_uf, p.ano, p.genero
