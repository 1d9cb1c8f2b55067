-- uses: ingest_loan_applications, ingest_repayments, ingest_behavioral_signals
WITH loan_applications AS (FROM loan_applications UNION ALL BY NAME FROM ingest_loan_applications),
    repayments AS (
        FROM repayments UNION ALL BY NAME SELECT * EXCLUDE (line_id, year, month) FROM ingest_repayments
    ),
    behavioral_signals AS (FROM behavioral_signals UNION ALL BY NAME FROM ingest_behavioral_signals)
SELECT 'grade' AS report, * FROM {segment_by_grade}
UNION ALL BY NAME SELECT 'channel' AS report, * FROM {channel_economics}
UNION ALL BY NAME SELECT 'cohort' AS report, * FROM {cohort_vintage}
