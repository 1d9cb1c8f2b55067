SELECT low_cash_flow, volatility_spike,
    count(*) AS signals,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (is_followed) AS followed_signals,
    followed_signals / signals AS followed_rate
FROM (
    SELECT customer_id,
        (cash_flow_ratio < 1) IS TRUE AS low_cash_flow,
        (balance_volatility > 10000) IS TRUE AS volatility_spike,
        EXISTS (
            SELECT 1 FROM repayments r
            WHERE r.customer_id = s.customer_id AND days_past_due > 30
                AND emi_due_date::DATE - s.ts::DATE BETWEEN 60 AND 90
        ) AS is_followed
    FROM (SELECT DISTINCT * FROM behavioral_signals WHERE customer_id IS NOT NULL) s
)
GROUP BY low_cash_flow, volatility_spike
