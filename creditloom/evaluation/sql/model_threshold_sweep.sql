-- uses: usable_scores
SELECT model_id, threshold, tp, fp,
    tp / nullif(max(tp) OVER (PARTITION BY model_id), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model_id), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision
FROM (
    SELECT DISTINCT model_id, probability AS threshold,
        (sum(outcome) OVER downwards)::BIGINT AS tp, (sum(1 - outcome) OVER downwards)::BIGINT AS fp
    FROM usable_scores
    WINDOW downwards AS (PARTITION BY model_id ORDER BY probability DESC)
)
