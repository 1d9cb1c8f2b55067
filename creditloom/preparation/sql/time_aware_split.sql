-- uses: model_matrix
WITH dated AS (
    SELECT customer_id, m.is_delinquent,
        IF(cohort_quarter = '-Q', NULL, TRY_CAST(origination_date AS DATE)) AS originated_on
    FROM model_matrix m
    JOIN mart_portfolio USING (customer_id)
    WHERE is_complete
)
SELECT *, IF(originated_on > cutoff_date, 'test', 'train') AS split
FROM (
    SELECT *,
        (SELECT list(originated_on ORDER BY originated_on NULLS LAST)[(4 * count(originated_on) + 4) // 5] FROM dated)
            AS cutoff_date
    FROM dated
)
