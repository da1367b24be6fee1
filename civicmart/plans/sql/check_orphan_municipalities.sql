SELECT 'populacao' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM populacao WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'idhm' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM idhm WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'municipio_despesas_funcao' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM municipio_despesas_funcao WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'municipio_receitas_orcamentarias' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM municipio_receitas_orcamentarias WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'resultados_candidato_municipio' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM resultados_candidato_municipio WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'candidatos' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM candidatos WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'ideb_municipio' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM ideb_municipio WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'registros_obito' AS table_name, id_municipio AS id_municipio, count(*) AS linhas FROM registros_obito WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio
UNION ALL
SELECT 'registros_nascimento' AS table_name, id_municipio_nascimento AS id_municipio, count(*) AS linhas FROM registros_nascimento WHERE id_municipio_nascimento IS NOT NULL AND id_municipio_nascimento NOT IN (SELECT id_municipio FROM municipio WHERE id_municipio IS NOT NULL) GROUP BY id_municipio_nascimento
