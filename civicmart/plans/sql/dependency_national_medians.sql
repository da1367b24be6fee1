-- uses: _dependency_base
SELECT ano, quantile_cont(own_pc, 0.5) AS median_receita_propria_pc_nacional,
       quantile_cont(transferencias_per_capita, 0.5) AS median_transfer_pc_nacional,
       quantile_cont(ratio, 0.5) AS median_dependency_ratio_nacional
FROM _dependency_base
WHERE receita_total_per_capita IS NOT NULL
GROUP BY ano
