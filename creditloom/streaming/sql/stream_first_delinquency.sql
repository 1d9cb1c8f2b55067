SELECT customer_id, event_id AS first_event_id, loan_id AS first_loan_id, ts AS first_ts, days_past_due AS first_dpd,
    max(days_past_due) OVER (PARTITION BY customer_id) AS worst_dpd,
    max(ts) OVER (PARTITION BY customer_id) AS last_ts
FROM repayments
WHERE customer_id IS NOT NULL AND days_past_due > 30
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts, event_id) = 1
