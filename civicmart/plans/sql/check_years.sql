SELECT 'resultados_candidato_municipio' AS table_name, 'eleicao' AS regra,
       count(*) FILTER (WHERE ano IS NOT NULL AND ano NOT IN (2000, 2004, 2008, 2012, 2016, 2020, 2024, 2028)) AS violacoes
FROM resultados_candidato_municipio
UNION ALL SELECT 'idhm', 'censo', count(*) FILTER (WHERE ano IS NOT NULL AND ano NOT IN (1991, 2000, 2010, 2022)) FROM idhm
UNION ALL SELECT 'municipio_despesas_funcao', 'siconfi', count(*) FILTER (WHERE ano < 2013) FROM municipio_despesas_funcao
UNION ALL SELECT 'municipio_receitas_orcamentarias', 'siconfi', count(*) FILTER (WHERE ano < 2013) FROM municipio_receitas_orcamentarias
