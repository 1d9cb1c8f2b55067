SELECT model_id, model_name, model_version, status, TRY_CAST(registered[:10] AS DATE) AS registered_on,
    metrics.auc, metrics.gini, metrics.precision, metrics.recall, metrics.f1, n_features,
    list_filter(
        ['avg_dpd', 'delinquency_ratio', 'delinquent_emis', 'max_dpd', 'max_dpd_bucket', 'risk_grade_encoded',
         'total_emis'],
        lambda leak: list_contains(features, leak)
    ) AS leaking_features,
    status = 'champion' AND NOT EXISTS (
        FROM model_cards WHERE model_name = c.model_name AND status = 'champion' AND model_version > c.model_version
    ) AS is_serving
FROM model_cards c
