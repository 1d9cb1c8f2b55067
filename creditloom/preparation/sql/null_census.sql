-- uses: model_features, master_values, matrix_values
SELECT feature, feature_no,
    (SELECT count(*) FROM model_matrix) AS total_rows,
    (SELECT count(customer_id) FROM master_values WHERE feature = f.feature AND value IS NULL) AS nulls_before,
    (SELECT count(*) FROM matrix_values WHERE feature = f.feature AND value IS NULL) AS nulls_after
FROM model_features f
