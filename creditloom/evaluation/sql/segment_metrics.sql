-- uses: usable_scores, dim_customers
-- Metrics per model and channel, and over all channels where that is null. The AUC is by the rank-sum formula.
SELECT model_id, acquisition_channel, rows_used, positives,
    round(COLUMNS('auc|gini|precision|recall|f1') * (1 + 1e-12), 4)
FROM (
    SELECT model_id, acquisition_channel, count(*) AS rows_used, sum(outcome)::BIGINT AS positives,
        (sum(outcome * mean_rank) - positives * (positives + 1) / 2)
            / nullif(positives * (rows_used - positives), 0) AS auc,
        2 * auc - 1 AS gini,
        ifnull(avg(outcome) FILTER (predicted = 1), 0) AS precision,
        ifnull(avg(predicted) FILTER (outcome = 1), 0) AS recall,
        IF(recall > 0, 2 / (1 / precision + 1 / recall), 0) AS f1
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
        FROM (
            SELECT s.*, unnest([ifnull(c.acquisition_channel, '(unknown)'), NULL]) AS acquisition_channel
            FROM usable_scores s
            LEFT JOIN dim_customers c USING (customer_id)
        )
        WINDOW by_score AS (PARTITION BY model_id, acquisition_channel ORDER BY probability)
    )
    GROUP BY model_id, acquisition_channel
)
