SELECT * EXCLUDE (ratio, points),
    round(ratio + sign(ratio) * 1e-8, 4) AS volatility_to_balance_ratio,
    len(list_filter([0.8, 1.0, 1.3], lambda cut: avg_cash_flow_ratio + 1e-8 >= cut))::INT AS cash_flow_score,
    least(round(points + sign(points) * 1e-8, 2), 10) AS stress_score
FROM (
    SELECT request_id, requested_at, r.customer_id, count(event_id) AS signal_rows,
        ifnull(favg(avg_monthly_balance), 0) AS avg_balance,
        ifnull(favg(balance_volatility), 0) AS avg_balance_volatility,
        ifnull(favg(cash_flow_ratio), 1) AS avg_cash_flow_ratio,
        ifnull(max(num_spending_shocks), 0) AS max_spending_shocks,
        ifnull(max(missed_bill_payments), 0) AS missed_bills,
        avg_balance_volatility / nullif(avg_balance, 0) AS ratio,
        5 * greatest(1 - avg_cash_flow_ratio, 0) + 2 * missed_bills
            + 1.5 * (max_spending_shocks + (avg_balance_volatility - 1e-8 > 10000)::INT) AS points
    FROM feature_requests r
    LEFT JOIN (
        SELECT DISTINCT *, (SELECT min(arrived_at) FROM signal_arrivals a WHERE a.event_id = b.event_id) AS arrived_at
        FROM behavioral_signals b
    ) s ON s.customer_id = r.customer_id AND greatest(ts, coalesce(arrived_at, ts))::DATE < requested_at::DATE
    GROUP BY request_id, requested_at, r.customer_id
)
