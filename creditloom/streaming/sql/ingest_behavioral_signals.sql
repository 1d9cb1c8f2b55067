-- uses: judged_lines
SELECT line_id,
    texts['event_id'] AS event_id,
    texts['event_type'] AS event_type,
    moments['ts'] AS ts,
    texts['customer_id'] AS customer_id,
    texts['avg_monthly_balance']::DOUBLE AS avg_monthly_balance,
    texts['balance_volatility']::DOUBLE AS balance_volatility,
    texts['num_spending_shocks']::BIGINT AS num_spending_shocks,
    texts['cash_flow_ratio']::DOUBLE AS cash_flow_ratio,
    texts['app_login_frequency']::BIGINT AS app_login_frequency,
    texts['missed_bill_payments']::BIGINT AS missed_bill_payments,
    strftime(ts, '%Y') AS year,
    strftime(ts, '%m') AS month
FROM judged_lines
WHERE topic = 'behavioral_signals' AND reason IS NULL
