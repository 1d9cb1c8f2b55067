-- A null passes only where it says so, and a range includes its ends.
SELECT * FROM (VALUES
    ('risk_features', 'no_null_customer_id', 'customer_id', NULL, NULL, false),
    ('risk_features', 'no_null_credit_score', 'credit_score_proxy', NULL, NULL, false),
    ('risk_features', 'no_null_avg_dpd', 'avg_dpd', NULL, NULL, false),
    ('risk_features', 'credit_score_in_range', 'credit_score_proxy', 150e0, 1100e0, false),
    ('risk_features', 'avg_dpd_non_negative', 'avg_dpd', 0, NULL, false),
    ('risk_features', 'delinquency_ratio_0_1', 'delinquency_ratio', 0, 1.01, true),
    ('risk_features', 'risk_grade_encoded_1_5', 'risk_grade_encoded', 1, 5, false),
    ('risk_features', 'max_dpd_bucket_0_4', 'max_dpd_bucket', 0, 4, false),
    ('risk_features', 'label_is_binary', 'is_delinquent', 0, 1, false),
    ('behavioral_features', 'no_null_balance', 'avg_balance', NULL, NULL, false),
    ('behavioral_features', 'no_null_cash_flow', 'avg_cash_flow_ratio', NULL, NULL, false),
    ('behavioral_features', 'balance_positive', 'avg_balance', 0, NULL, false),
    ('behavioral_features', 'volatility_non_negative', 'avg_balance_volatility', 0, NULL, false),
    ('behavioral_features', 'stress_score_0_10', 'stress_score', 0, 10, false),
    ('behavioral_features', 'cash_flow_score_0_3', 'cash_flow_score', 0, 3, false),
    ('behavioral_features', 'spending_shocks_positive', 'max_spending_shocks', 0, NULL, false),
    ('behavioral_features', 'missed_bills_positive', 'missed_bills', 0, NULL, false),
    ('master_features', 'income_k_positive', 'income_k', 1e-300, NULL, false)
) AS rules(suite, check_name, feature, low, high, null_passes)
