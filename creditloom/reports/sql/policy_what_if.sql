-- uses: mart_portfolio
SELECT scenario,
    count(is_delinquent) AS customers,
    round(100 * avg(is_delinquent) + 1e-9, 1) AS delinq_rate,
    round(favg(risk_adjusted_return)) AS avg_return,
    round(40 * fsum(is_delinquent * loan_amount) / nullif(fsum(loan_amount), 0), 1) AS net_credit_loss_rate,
    round(favg(customer_ltv_proxy)) AS avg_clv
FROM (VALUES ('baseline'), ('policy')) AS scenarios(scenario)
LEFT JOIN mart_portfolio
    ON scenario = 'baseline' OR (risk_grade <> 'D' AND risk_grade <> 'E' AND loan_tenure_months > 11)
GROUP BY scenario
