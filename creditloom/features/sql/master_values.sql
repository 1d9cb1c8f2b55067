-- uses: master_features
-- One row per customer and master column; only a registered feature has a group.
SELECT customer_id, label, feature, value,
    CASE
        WHEN feature IN ('total_shortfall', 'age', 'income_monthly', 'is_delinquent') THEN NULL
        WHEN regexp_matches(feature, 'balance|cash_flow|shocks|bills|stress') THEN 'behavioral_features'
        WHEN regexp_matches(feature, 'approved|channel|product|employment|city|income') THEN 'acquisition_features'
        ELSE 'risk_features'
    END AS feature_group
FROM (SELECT customer_id, is_delinquent AS label, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM master_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, label))))
