-- uses: mart_portfolio
SELECT customer_id, avg_cash_flow_ratio, avg_balance_volatility,
    1 - avg_cash_flow_ratio > 1e-8 AS low_cash_flow,
    avg_balance_volatility - 10000 > 1e-8 AS volatility_spike,
    low_cash_flow::INT + volatility_spike::INT AS flag_count,
    is_delinquent = 0 AS still_good
FROM mart_portfolio
WHERE low_cash_flow OR volatility_spike
