-- uses: champion_batch_scores
SELECT rival.model_id AS challenger_id,
    champion.predicted AS champion_predicted,
    rival.predicted AS challenger_predicted,
    count(*) AS customers,
    count(*) FILTER (is_delinquent = 1) AS delinquent,
    delinquent / customers AS delinquency_rate
FROM champion_batch_scores champion
JOIN tree_margins rival USING (customer_id)
JOIN model_matrix USING (customer_id)
WHERE NOT rival.is_serving
GROUP BY 1, 2, 3
