-- uses: fct_eleicoes, dim_municipio
SELECT f.id_municipio, d.nome_municipio, d.sigla_uf, f.ano, f.turno, f.total_votos, f.total_candidatos, f.total_partidos,
       f.partido_vencedor, f.votos_vencedor, f.percentual_vencedor
FROM fct_eleicoes f JOIN dim_municipio d ON d.id_municipio_ibge = f.id_municipio
