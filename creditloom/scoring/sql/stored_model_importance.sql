SELECT *, (row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature))::INT AS importance_rank
FROM (
    SELECT model_id, 'trees' AS model_kind, feature,
        avg(gain) / sum(avg(gain)) OVER (PARTITION BY model_id) AS importance
    FROM model_nodes WHERE NOT is_leaf GROUP BY model_id, feature
    UNION ALL
    SELECT model_id, 'linear', feature, abs(weight) FROM model_weights WHERE feature <> 'intercept'
)
QUALIFY importance_rank <= 15
