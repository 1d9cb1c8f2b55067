-- uses: registry_listing, matrix_values
WITH terms AS (
    FROM model_weights JOIN registry_listing USING (model_id) WHERE model_name = 'delinquency_baseline' AND is_serving
)
SELECT *, (SELECT weight FROM terms WHERE feature = 'intercept') + sum(contribution) OVER (PARTITION BY customer_id)
    AS margin
FROM (
    SELECT customer_id, feature, value AS feature_value, weight * (value - center) / spread AS contribution
    FROM matrix_values
    JOIN terms USING (feature)
    WHERE is_complete
)
