-- uses: master_summaries
SELECT feature, feature_group, n_values, round(COLUMNS('_value$|^p') + sign(COLUMNS('_value$|^p')) * 1e-8, 3)
FROM master_summaries
WHERE feature_group IS NOT NULL
