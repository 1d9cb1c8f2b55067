-- uses: champion_batch_scores
SELECT cutoff_pct::INT AS cutoff_pct,
    count(is_delinquent) AS customers,
    round(100 * avg(is_delinquent) + 1e-9, 1) AS delinq_rate,
    round(favg(risk_adjusted_return)) AS avg_return,
    round(40 * fsum(is_delinquent * loan_amount) / nullif(fsum(loan_amount), 0), 1) AS net_credit_loss_rate,
    round(favg(customer_ltv_proxy)) AS avg_clv,
    customers / (SELECT nullif(count(*), 0) FROM champion_batch_scores) AS kept_share
FROM generate_series(10, 100, 10) AS cutoffs(cutoff_pct)
LEFT JOIN (FROM champion_batch_scores JOIN mart_portfolio USING (customer_id)) ON probability <= cutoff_pct / 100
GROUP BY cutoff_pct
