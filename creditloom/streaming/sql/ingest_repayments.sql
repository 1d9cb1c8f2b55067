-- uses: judged_lines
SELECT line_id,
    texts['event_id'] AS event_id,
    texts['event_type'] AS event_type,
    moments['ts'] AS ts,
    texts['customer_id'] AS customer_id,
    texts['loan_id'] AS loan_id,
    moments['emi_due_date'] AS emi_due_date,
    texts['emi_amount']::DOUBLE AS emi_amount,
    texts['amount_paid']::DOUBLE AS amount_paid,
    texts['days_past_due']::BIGINT AS days_past_due,
    texts['payment_mode'] AS payment_mode,
    texts['is_partial']::BOOLEAN AS is_partial,
    strftime(ts, '%Y') AS year,
    strftime(ts, '%m') AS month
FROM judged_lines
WHERE topic = 'repayments' AND reason IS NULL
