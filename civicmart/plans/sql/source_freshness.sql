WITH d AS (
    SELECT 'resultados_candidato_municipio' AS table_name, max(CAST(data_eleicao AS DATE)) AS ultima_data FROM resultados_candidato_municipio
    UNION ALL SELECT 'registros_obito', max(CAST(data_obito AS DATE)) FROM registros_obito
    UNION ALL SELECT 'registros_nascimento', max(CAST(data_nascimento AS DATE)) FROM registros_nascimento
)
SELECT table_name, ultima_data, CAST(DATE '2024-12-31' - ultima_data AS INTEGER) AS dias,
       CASE WHEN DATE '2024-12-31' - ultima_data <= 90 THEN 'ok' WHEN DATE '2024-12-31' - ultima_data <= 180 THEN 'warn' ELSE 'error' END AS status
FROM d
