-- uses: stg_eleicoes
WITH races AS (
    SELECT * FROM stg_eleicoes WHERE cargo = 'prefeito'
), totals AS (
    SELECT id_municipio, ano, sum(votos) AS total_votos, count(DISTINCT sequencial_candidato) AS total_candidatos,
           count(DISTINCT sigla_partido) AS total_partidos
    FROM races GROUP BY id_municipio, ano
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_municipio, ano
                                     ORDER BY turno DESC, votos DESC NULLS LAST, sequencial_candidato) AS rn
        FROM races WHERE is_eleito
    ) WHERE rn = 1
), terms AS (
    SELECT w.id_municipio, w.ano AS ano_eleicao, w.nome_candidato, w.nome_urna_candidato,
           w.sigla_partido AS partido_vencedor, w.votos AS votos_vencedor, w.turno AS turno_eleicao,
           t.total_votos, t.total_candidatos, t.total_partidos
    FROM winners w JOIN totals t ON t.id_municipio = w.id_municipio AND t.ano = w.ano
), seq AS (
    SELECT *, row_number() OVER (PARTITION BY id_municipio ORDER BY ano_eleicao) AS sequencia_mandato_municipio,
           lag(partido_vencedor) OVER (PARTITION BY id_municipio ORDER BY ano_eleicao) AS partido_mandato_anterior,
           lag(ano_eleicao) OVER (PARTITION BY id_municipio ORDER BY ano_eleicao) AS eleicao_anterior
    FROM terms
)
SELECT md5(id_municipio || '-' || CAST(ano_eleicao AS VARCHAR)) AS sk_mandato, md5(id_municipio) AS sk_municipio,
       id_municipio, ano_eleicao, nome_candidato, nome_urna_candidato,
       CAST(ano_eleicao + 1 AS VARCHAR) || '-' || CAST(ano_eleicao + 4 AS VARCHAR) AS periodo_mandato,
       ano_eleicao + 1 AS ano_inicio_mandato, ano_eleicao + 4 AS ano_fim_mandato, sequencia_mandato_municipio,
       partido_vencedor, votos_vencedor, total_votos, turno_eleicao, total_candidatos, total_partidos,
       CASE WHEN total_votos > 0 THEN round(CAST(votos_vencedor AS DOUBLE) / CAST(total_votos AS DOUBLE) * 100 * 100) / 100 END AS percentual_vencedor,
       CASE WHEN total_candidatos = 1 THEN 'Sem Competicao' WHEN total_candidatos = 2 THEN 'Bipolar'
            WHEN total_candidatos <= 4 THEN 'Moderada' ELSE 'Alta' END AS nivel_competicao,
       partido_mandato_anterior, eleicao_anterior,
       coalesce(partido_vencedor = partido_mandato_anterior AND ano_eleicao - eleicao_anterior = 4, false) AS is_continuidade_partidaria,
       CASE WHEN partido_mandato_anterior IS NOT NULL THEN partido_vencedor <> partido_mandato_anterior END AS is_mudanca_partido,
       sum(CASE WHEN partido_mandato_anterior IS NULL OR partido_vencedor <> partido_mandato_anterior THEN 1 ELSE 0 END)
           OVER (PARTITION BY id_municipio ORDER BY ano_eleicao ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sequencia_partido_municipio
FROM seq
