-- uses: dim_mandato_prefeito
SELECT ano_eleicao, periodo_mandato, nome_candidato, nome_urna_candidato, partido_vencedor, percentual_vencedor,
       nivel_competicao, is_continuidade_partidaria, total_candidatos
FROM dim_mandato_prefeito WHERE id_municipio = '3500001'
