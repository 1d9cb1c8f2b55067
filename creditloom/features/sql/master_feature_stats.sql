-- uses: master_summaries
SELECT feature, n_values, round(COLUMNS('_value$|^p') + sign(COLUMNS('_value$|^p')) * 1e-8, 2)
FROM master_summaries
