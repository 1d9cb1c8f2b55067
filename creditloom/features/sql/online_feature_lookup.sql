-- uses: master_values
SELECT request_id, r.customer_id, lookup_status,
    ifnull(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS feature_names,
    ifnull(list(value ORDER BY feature) FILTER (feature IS NOT NULL), []) AS feature_values
FROM (
    SELECT *,
        CASE
            WHEN ifnull(len(feature_groups), 0) = 0 OR len(feature_groups) > len(list_filter(feature_groups,
                lambda name: name IN ('risk_features', 'behavioral_features', 'acquisition_features')))
                THEN 'bad_request'
            WHEN customer_id IN (SELECT customer_id FROM master_features) THEN 'found'
            ELSE 'not_found'
        END AS lookup_status
    FROM feature_requests
) r
LEFT JOIN master_values v
    ON v.customer_id = r.customer_id AND lookup_status = 'found' AND list_contains(feature_groups, feature_group)
GROUP BY request_id, r.customer_id, lookup_status
