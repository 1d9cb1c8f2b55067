SELECT event_id, customer_id, ts, cash_flow_ratio, balance_volatility,
    (cash_flow_ratio < 1) IS TRUE AS low_cash_flow,
    (balance_volatility > 10000) IS TRUE AS volatility_spike,
    low_cash_flow::INT + volatility_spike::INT AS flag_count
FROM behavioral_signals
WHERE cash_flow_ratio < 1 OR balance_volatility > 10000
