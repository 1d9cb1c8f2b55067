-- uses: master_features
SELECT *, credit_score_proxy + channel_risk_score + product_risk_score + employment_score + city_tier_encoded + income_k
    IS NOT NULL AS is_complete
FROM (
    SELECT customer_id, is_delinquent,
        COLUMNS('^credit_|_risk_score|employment|city|income_k|approved')::DOUBLE,
        ifnull(COLUMNS('per_emi|partial|to_balance|shocks|bills'), 0)::DOUBLE,
        ifnull(COLUMNS('^avg_balance|cash_flow|stress'),
            median(COLUMNS('^avg_balance|cash_flow|stress')) OVER ())::DOUBLE
    FROM master_features
    WHERE customer_id IS NOT NULL
)
