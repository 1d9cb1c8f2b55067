-- uses: mart_portfolio
SELECT count(*) AS total_customers,
    count(*) FILTER (is_delinquent = 1) AS delinquent_count,
    count(DISTINCT cohort_quarter) AS cohort_count,
    round(100 * delinquent_count / nullif(total_customers, 0) + 1e-9, 2) AS delinquency_rate_pct,
    round(favg(income_monthly)) AS avg_income,
    round(favg(cost_of_acquisition_inr)) AS avg_cac_inr,
    round(favg(risk_adjusted_return)) AS avg_risk_adj_return,
    round(favg(customer_ltv_proxy)) AS avg_clv_proxy,
    round(favg(credit_score_proxy) + 1e-9, 1) AS avg_credit_score,
    round(favg(avg_approval_turnaround_days) + 1e-9, 1) AS avg_turnaround_days
FROM mart_portfolio
