-- uses: quality_risk_features, quality_behavioral_features, quality_master_features
SELECT *, (sum(passed::INT) OVER ())::INT AS checks_passed, bool_and(passed) OVER () AS gate_open
FROM (
    SELECT check_name, 'risk_features' AS suite, passed FROM quality_risk_features
    UNION ALL
    SELECT check_name, 'behavioral_features', passed FROM quality_behavioral_features
    UNION ALL
    SELECT check_name, 'master_features', passed FROM quality_master_features
)
