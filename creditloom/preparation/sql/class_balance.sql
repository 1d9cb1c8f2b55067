-- uses: model_matrix
WITH complete AS (
    SELECT count(*) FILTER (is_delinquent = 1) AS p, count(*) FILTER (is_delinquent = 0) AS n,
        p - round(p / 5)::BIGINT AS train_p, n - round(n / 5)::BIGINT AS train_n,
        IF(least(train_p, train_n) > 1, greatest(train_p, train_n), NULL) AS evened
    FROM model_matrix WHERE is_complete
)
SELECT *, round(100 * positives / nullif(positives + negatives, 0) + 1e-9, 1) AS positive_pct,
    round(negatives / nullif(positives, 0) + 1e-9, 2) AS class_weight
FROM (
    SELECT 'master' AS stage, count(*) FILTER (is_delinquent = 1) AS positives,
        count(*) FILTER (is_delinquent = 0) AS negatives
    FROM master_features
    UNION ALL SELECT 'complete', p, n FROM complete
    UNION ALL SELECT 'train', train_p, train_n FROM complete
    UNION ALL SELECT 'test', p - train_p, n - train_n FROM complete
    UNION ALL SELECT 'balanced_train', ifnull(evened, train_p), ifnull(evened, train_n) FROM complete
)
