-- uses: dim_municipio
SELECT id_municipio_ibge, nome_municipio, sigla_uf, populacao
FROM dim_municipio
WHERE contains(lower(nome_municipio), 'são')
ORDER BY populacao DESC NULLS LAST, id_municipio_ibge
LIMIT 20
