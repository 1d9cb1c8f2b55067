-- uses: offline_features
SELECT * EXCLUDE (approved_count, channel_risk_score, product_risk_score, employment_score, city_tier_encoded, income_k)
FROM offline_features
WHERE customer_id IN (SELECT customer_id FROM feature_requests) OR (SELECT count(customer_id) FROM feature_requests) = 0
