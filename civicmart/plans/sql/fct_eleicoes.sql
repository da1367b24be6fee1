-- uses: stg_eleicoes, dim_municipio
WITH races AS (
    SELECT * FROM stg_eleicoes WHERE cargo = 'prefeito'
), totals AS (
    SELECT id_municipio, ano, turno, sum(votos) AS total_votos, count(DISTINCT sequencial_candidato) AS total_candidatos,
           count(DISTINCT sigla_partido) AS total_partidos
    FROM races GROUP BY id_municipio, ano, turno
)
SELECT d.sk_municipio, t.ano AS sk_ano, t.id_municipio, t.ano, t.turno, t.total_votos, t.total_candidatos,
       t.total_partidos, e.sigla_partido AS partido_vencedor, e.votos AS votos_vencedor,
       CASE WHEN t.total_votos > 0 THEN round(CAST(e.votos AS DOUBLE) / CAST(t.total_votos AS DOUBLE) * 100 * 100) / 100 END AS percentual_vencedor,
       t.total_candidatos AS indice_competicao
FROM totals t
JOIN dim_municipio d ON d.id_municipio_ibge = t.id_municipio
LEFT JOIN races e ON e.is_eleito AND e.id_municipio = t.id_municipio AND e.ano = t.ano AND e.turno = t.turno
WHERE t.ano BETWEEN 1990 AND 2030
