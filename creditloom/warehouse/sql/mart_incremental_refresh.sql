-- uses: dim_customers, ingest_loan_applications, ingest_repayments, ingest_behavioral_signals
WITH loan_applications AS (FROM loan_applications UNION ALL BY NAME FROM ingest_loan_applications),
    repayments AS (
        FROM repayments UNION ALL BY NAME SELECT * EXCLUDE (line_id, year, month) FROM ingest_repayments
    ),
    behavioral_signals AS (FROM behavioral_signals UNION ALL BY NAME FROM ingest_behavioral_signals)
SELECT *,
    CASE
        WHEN NOT EXISTS (FROM dim_customers WHERE customer_id IS NOT DISTINCT FROM m.customer_id) THEN 'inserted'
        WHEN customer_id IN (SELECT texts['customer_id'] FROM judged_lines WHERE reason IS NULL) THEN 'refreshed'
        ELSE 'untouched'
    END AS change
FROM {mart_portfolio} m
