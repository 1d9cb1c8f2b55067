-- uses: event_conformance, ingest_loan_applications, ingest_repayments, ingest_behavioral_signals
WITH loan_applications AS (
    FROM loan_applications ANTI JOIN (FROM event_conformance WHERE topic = 'loan_applications') USING (event_id)
    UNION ALL BY NAME FROM ingest_loan_applications
), repayments AS (
    FROM repayments ANTI JOIN (FROM event_conformance WHERE topic = 'repayments') USING (event_id)
    UNION ALL BY NAME FROM ingest_repayments
), behavioral_signals AS (
    FROM behavioral_signals ANTI JOIN (FROM event_conformance WHERE topic = 'behavioral_signals') USING (event_id)
    UNION ALL BY NAME FROM ingest_behavioral_signals
), sizes AS (
    SELECT stage, positives + negatives AS size FROM {class_balance}
), gate AS (
    SELECT DISTINCT checks_passed, gate_open FROM {validation_gate}
)
SELECT stage_no, stage,
    IF(stage_no < 4 OR (SELECT gate_open FROM gate), 'done', IF(stage_no = 4, 'failed', 'skipped')) AS status,
    IF(stage_no <= 4 OR (SELECT gate_open FROM gate), figure, NULL)::BIGINT AS produced
FROM (VALUES
    (1, 'ingest', (SELECT count(*) FROM {all_events})),
    (2, 'warehouse', (SELECT size FROM sizes WHERE stage = 'master')),
    (3, 'features', (SELECT size FROM sizes WHERE stage = 'master')),
    (4, 'validation', (SELECT checks_passed FROM gate)),
    (5, 'preparation', (SELECT sum(size) FROM sizes WHERE stage IN ('balanced_train', 'test'))),
    (6, 'training', 2),
    (7, 'registration', (SELECT count(*) + 1 FROM model_cards))
) AS stages(stage_no, stage, figure)
