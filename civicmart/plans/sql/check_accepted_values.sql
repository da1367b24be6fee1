SELECT 'municipio' AS table_name, 'sigla_uf' AS column_name,
       count(*) FILTER (WHERE sigla_uf IS NOT NULL AND upper(sigla_uf) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) AS violacoes
FROM municipio
UNION ALL SELECT 'populacao', 'sigla_uf', count(*) FILTER (WHERE sigla_uf IS NOT NULL AND upper(sigla_uf) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) FROM populacao
UNION ALL SELECT 'resultados_candidato_municipio', 'sigla_uf', count(*) FILTER (WHERE sigla_uf IS NOT NULL AND upper(sigla_uf) NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) FROM resultados_candidato_municipio
UNION ALL SELECT 'municipio', 'nome_regiao', count(*) FILTER (WHERE nome_regiao IS NOT NULL AND nome_regiao NOT IN ('Norte','Nordeste','Sudeste','Sul','Centro-Oeste')) FROM municipio
UNION ALL SELECT 'resultados_candidato_municipio', 'resultado', count(*) FILTER (WHERE resultado IS NOT NULL AND lower(trim(resultado)) NOT IN ('eleito','nao eleito','2º turno')) FROM resultados_candidato_municipio
UNION ALL SELECT 'ideb_municipio', 'rede', count(*) FILTER (WHERE rede IS NOT NULL AND rede NOT IN ('publica','municipal','estadual','privada')) FROM ideb_municipio
