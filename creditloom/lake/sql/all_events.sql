SELECT 'loan_applications' AS topic, event_id, ts, customer_id, to_json(e) AS body FROM loan_applications e
UNION ALL
SELECT 'repayments', event_id, ts, customer_id, to_json(e) FROM repayments e
UNION ALL
SELECT 'behavioral_signals', event_id, ts, customer_id, to_json(e) FROM behavioral_signals e
