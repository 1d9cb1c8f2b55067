-- uses: mart_portfolio
SELECT customer_id, avg_balance, avg_balance_volatility, avg_cash_flow_ratio, max_spending_shocks, missed_bills,
    round(ratio + sign(ratio) * 1e-8, 4) AS volatility_to_balance_ratio,
    len(list_filter([0.8, 1.0, 1.3], lambda cut: avg_cash_flow_ratio + 1e-8 >= cut))::INT AS cash_flow_score,
    ['distressed', 'stressed', 'neutral', 'healthy'][cash_flow_score + 1] AS cash_flow_segment,
    least(round(points + sign(points) * 1e-8, 2), 10) AS stress_score,
    is_delinquent AS label
FROM (
    SELECT *, avg_balance_volatility / nullif(avg_balance, 0) AS ratio,
        5 * greatest(1 - avg_cash_flow_ratio, 0) + 2 * missed_bills
            + 1.5 * (max_spending_shocks + (avg_balance_volatility - 1e-8 > 10000)::INT) AS points
    FROM mart_portfolio
)
