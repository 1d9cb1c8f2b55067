SELECT customer_id,
    count(*) FILTER (kind = 'repayment') AS repayment_rows,
    count(*) FILTER (kind = 'signal') AS signal_rows,
    ifnull(fsum(amount_paid), 0) AS amount_paid,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (
    SELECT 'repayment' AS kind, customer_id, ts, amount_paid FROM repayments
    UNION ALL
    SELECT 'signal', customer_id, ts, NULL FROM behavioral_signals
) e
WHERE NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.customer_id = e.customer_id)
GROUP BY customer_id
