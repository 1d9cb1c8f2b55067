-- uses: model_features, master_values
-- The AUC by the rank-sum formula, tied values sharing their mean rank.
SELECT feature, count(*) AS rows_used,
    (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    greatest(auc, 1 - auc) AS separation,
    feature IN (SELECT feature FROM model_features) AS in_model
FROM (
    SELECT feature, label, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM master_values
    WHERE value IS NOT NULL AND feature <> 'is_delinquent'
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value + sign(value) * 1e-11, 6))
)
GROUP BY feature
