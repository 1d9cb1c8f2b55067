-- uses: master_values, row_rules
SELECT customer_id, check_name, value AS bad_value
FROM master_values
JOIN row_rules USING (feature)
WHERE value < low OR value > high OR (value IS NULL AND NOT null_passes)
UNION ALL
SELECT customer_id, 'no_null_customer_id', NULL FROM master_features WHERE customer_id IS NULL
