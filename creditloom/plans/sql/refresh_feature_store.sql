-- uses: event_conformance
WITH loan_applications AS (
    FROM loan_applications ANTI JOIN (FROM event_conformance WHERE topic = 'loan_applications') USING (event_id)
), repayments AS (
    FROM repayments ANTI JOIN (FROM event_conformance WHERE topic = 'repayments') USING (event_id)
), behavioral_signals AS (
    FROM behavioral_signals ANTI JOIN (FROM event_conformance WHERE topic = 'behavioral_signals') USING (event_id)
), master AS {master_features}
SELECT DISTINCT (SELECT count(*) FROM master) AS master_rows,
    checks_passed,
    25 - checks_passed AS checks_failed,
    gate_open,
    IF(gate_open, (SELECT count(*) FROM master), NULL) AS training_rows,
    IF(gate_open, 25, NULL) AS total_features,
    IF(gate_open, (SELECT round(100 * avg(is_delinquent) + 1e-9, 1) FROM master), NULL) AS delinquency_rate_pct
FROM {validation_gate}
