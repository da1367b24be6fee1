-- uses: stg_despesas, stg_receitas, stg_populacao, dim_municipio
WITH e AS (
    SELECT id_municipio, ano,
           sum(CASE WHEN tipo_estagio = 'empenhado' THEN valor ELSE 0 END) AS despesa_empenhada,
           sum(CASE WHEN tipo_estagio = 'liquidado' THEN valor ELSE 0 END) AS despesa_liquidada,
           sum(CASE WHEN tipo_estagio = 'pago' THEN valor ELSE 0 END) AS despesa_paga
    FROM stg_despesas GROUP BY id_municipio, ano
), r AS (
    SELECT id_municipio, ano,
           sum(CASE WHEN tipo_receita = 'receita_bruta' THEN valor ELSE 0 END) AS receita_bruta,
           sum(CASE WHEN is_deducao THEN valor ELSE 0 END) AS deducoes,
           sum(CASE WHEN tipo_receita = 'deducao_fundeb' THEN valor ELSE 0 END) AS deducao_fundeb
    FROM stg_receitas GROUP BY id_municipio, ano
), t AS (
    SELECT coalesce(e.id_municipio, r.id_municipio) AS id_municipio, coalesce(e.ano, r.ano) AS ano,
           coalesce(e.despesa_empenhada, 0) AS despesa_empenhada, coalesce(e.despesa_liquidada, 0) AS despesa_liquidada,
           coalesce(e.despesa_paga, 0) AS despesa_paga, coalesce(r.receita_bruta, 0) AS receita_bruta,
           coalesce(r.deducoes, 0) AS deducoes, coalesce(r.deducao_fundeb, 0) AS deducao_fundeb
    FROM e FULL OUTER JOIN r ON e.id_municipio = r.id_municipio AND e.ano = r.ano
), f AS (
    SELECT d.sk_municipio, t.ano AS sk_ano, t.*, t.receita_bruta - t.deducoes AS receita_liquida,
           t.receita_bruta - t.deducoes - t.despesa_paga AS saldo_fiscal,
           coalesce(p.populacao, d.populacao) AS populacao
    FROM t JOIN dim_municipio d ON d.id_municipio_ibge = t.id_municipio
    LEFT JOIN stg_populacao p ON p.id_municipio = t.id_municipio AND p.ano = t.ano
    WHERE t.ano BETWEEN 1990 AND 2030
)
SELECT sk_municipio, sk_ano, id_municipio, ano, despesa_empenhada, despesa_liquidada, despesa_paga, receita_bruta,
       deducoes, deducao_fundeb, receita_liquida, saldo_fiscal,
       CASE WHEN despesa_empenhada > 0
            THEN round(CAST(despesa_paga AS DOUBLE) / CAST(despesa_empenhada AS DOUBLE) * 100 * 100) / 100 END
           AS taxa_execucao_percentual,
       populacao,
       CASE WHEN populacao > 0 THEN round(CAST(despesa_paga AS DOUBLE) / populacao * 100) / 100 END
           AS despesa_total_per_capita,
       CASE WHEN populacao > 0 THEN round(CAST(receita_liquida AS DOUBLE) / populacao * 100) / 100 END
           AS receita_total_per_capita,
       CASE WHEN populacao > 0 THEN round(CAST(saldo_fiscal AS DOUBLE) / populacao * 100) / 100 END
           AS saldo_fiscal_per_capita
FROM f
