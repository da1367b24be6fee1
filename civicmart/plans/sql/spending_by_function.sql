-- uses: stg_despesas, fct_financas_municipais
SELECT d.id_municipio, d.ano, d.conta, sum(d.valor) AS valor_pago,
       CASE WHEN any_value(f.despesa_paga) > 0
            THEN sum(d.valor)::DOUBLE / any_value(f.despesa_paga)::DOUBLE * 100 END AS percentual,
       CASE WHEN any_value(f.populacao) > 0
            THEN sum(d.valor)::DOUBLE / any_value(f.populacao) END AS valor_per_capita
FROM stg_despesas d JOIN fct_financas_municipais f ON f.id_municipio = d.id_municipio AND f.ano = d.ano
WHERE d.tipo_estagio = 'pago'
GROUP BY d.id_municipio, d.ano, d.conta
