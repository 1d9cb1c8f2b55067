-- uses: champion_batch_scores
SELECT request_id, requested_at, r.customer_id, s.customer_id IS NOT NULL AS is_found, model_id, probability, predicted
FROM feature_requests r
LEFT JOIN champion_batch_scores s ON r.customer_id = s.customer_id
