SELECT event_id, customer_id,
    ifnull(COLUMNS('balance|ratio'), median(COLUMNS('balance|ratio')) OVER ()),
    ifnull(COLUMNS('shocks|bill'), 0),
    5 - list_count([s.avg_monthly_balance, s.balance_volatility, s.cash_flow_ratio, s.num_spending_shocks,
                    s.missed_bill_payments])::INT AS filled_fields
FROM (SELECT DISTINCT * FROM behavioral_signals) s
