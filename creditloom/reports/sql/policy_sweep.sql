-- uses: mart_portfolio
SELECT worst_grade, min_tenure,
    count(is_delinquent) AS customers,
    round(100 * avg(is_delinquent) + 1e-9, 1) AS delinq_rate,
    round(favg(risk_adjusted_return)) AS avg_return,
    round(40 * fsum(is_delinquent * loan_amount) / nullif(fsum(loan_amount), 0), 1) AS net_credit_loss_rate,
    round(favg(customer_ltv_proxy)) AS avg_clv,
    fsum(risk_adjusted_return) AS total_return
FROM (
    SELECT worst_grade, unnest([3, 6, 12, 18, 24, 36]) AS min_tenure
    FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS worst_grade)
)
LEFT JOIN mart_portfolio
    ON loan_tenure_months >= min_tenure AND (risk_grade <= worst_grade OR risk_grade NOT IN ('A', 'B', 'C', 'D', 'E'))
GROUP BY worst_grade, min_tenure
