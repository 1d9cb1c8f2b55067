-- uses: model_metrics
WITH standing AS (
    SELECT model_id, model_name, model_version, status, metrics.auc AS card_auc, ifnull(rows_used, 0) AS rows_used,
        auc, gini, ['Needs improvement', 'Good'][1 + (gini > 0.4)::INT] AS verdict,
        ifnull(auc >= 0.75, false) AS passes_gate
    FROM model_cards
    LEFT JOIN model_metrics USING (model_id)
)
SELECT *, passes_gate AND NOT EXISTS (
    FROM standing WHERE model_name = s.model_name AND (auc > s.auc OR (auc = s.auc AND model_version > s.model_version))
) AS is_best
FROM standing s
