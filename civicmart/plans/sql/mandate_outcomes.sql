-- uses: dim_municipio, dim_mandato_prefeito, dependency_indices, fct_financas_municipais, stg_ideb, infant_mortality_rate
WITH terms AS (
    SELECT * FROM dim_mandato_prefeito WHERE id_municipio IN (SELECT id_municipio_ibge FROM dim_municipio)
), owned AS (
    SELECT t.id_municipio, y.ano, max(t.ano_eleicao) AS ano_eleicao
    FROM terms t JOIN range(1990, 2040) AS y(ano) ON y.ano BETWEEN t.ano_eleicao + 1 AND t.ano_eleicao + 4
    GROUP BY t.id_municipio, y.ano
), dependency AS (
    SELECT id_municipio, ano_eleicao, avg(dependency_ratio) AS v
    FROM owned JOIN dependency_indices USING (id_municipio, ano) GROUP BY ALL
), balance AS (
    SELECT id_municipio, ano_eleicao, sum(saldo_fiscal) AS v
    FROM owned JOIN fct_financas_municipais USING (id_municipio, ano) GROUP BY ALL
), schools AS (
    SELECT id_municipio, ano_eleicao, avg(ideb::DOUBLE) AS v
    FROM owned JOIN stg_ideb USING (id_municipio, ano) GROUP BY ALL
), infants AS (
    SELECT id_municipio, ano_eleicao, sum(obitos_infantis)::DOUBLE / nullif(sum(nascidos_vivos), 0) * 1000 AS v
    FROM owned JOIN infant_mortality_rate USING (id_municipio, ano) GROUP BY ALL
)
SELECT t.id_municipio, t.ano_eleicao, t.nome_urna_candidato, t.partido_vencedor, d.v AS dependency_ratio_medio,
       b.v AS saldo_fiscal_total, s.v AS ideb_medio, i.v AS taxa_mortalidade_infantil
FROM terms t
LEFT JOIN dependency d USING (id_municipio, ano_eleicao)
LEFT JOIN balance b USING (id_municipio, ano_eleicao)
LEFT JOIN schools s USING (id_municipio, ano_eleicao)
LEFT JOIN infants i USING (id_municipio, ano_eleicao)
