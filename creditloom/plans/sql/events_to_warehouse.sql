-- uses: ingest_quarantine, ingest_loan_applications, ingest_repayments, ingest_behavioral_signals
WITH loan_applications AS (FROM ingest_loan_applications),
    repayments AS (FROM ingest_repayments),
    behavioral_signals AS (FROM ingest_behavioral_signals)
SELECT (SELECT count(*) FROM loan_applications) AS application_rows,
    (SELECT count(*) FROM repayments) AS repayment_rows,
    (SELECT count(*) FROM behavioral_signals) AS signal_rows,
    (SELECT count(*) FROM ingest_quarantine) AS rejected_lines,
    *
FROM {build_warehouse}
