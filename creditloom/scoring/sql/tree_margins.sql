-- uses: registry_listing, matrix_values
-- Every customer walked down every tree of the serving scorer and of its challengers.
WITH RECURSIVE walk(customer_id, node_id) AS (
    SELECT customer_id, unnest((
        SELECT list(node_id) FROM model_nodes JOIN registry_listing USING (model_id)
        WHERE node_depth = 0 AND model_name = 'delinquency_scorer' AND (is_serving OR status = 'challenger')
    ))
    FROM model_matrix
    UNION ALL
    SELECT walk.customer_id, CASE WHEN value IS NULL THEN missing_id WHEN value < threshold THEN yes_id ELSE no_id END
    FROM walk
    JOIN model_nodes n USING (node_id)
    LEFT JOIN matrix_values v ON v.customer_id = walk.customer_id AND v.feature = n.feature
    WHERE NOT is_leaf
)
SELECT customer_id, model_id, is_serving, fsum(leaf_value) AS margin,
    1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS predicted
FROM walk
JOIN model_nodes USING (node_id)
JOIN registry_listing USING (model_id)
WHERE is_leaf
GROUP BY customer_id, model_id, is_serving
