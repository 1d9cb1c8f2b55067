-- uses: policy_what_if
SELECT *, policy_value - baseline_value AS change, 100 * change / nullif(abs(baseline_value), 0) AS change_pct
FROM (
    SELECT unnest(['customers', 'delinq_rate', 'avg_return', 'net_credit_loss_rate', 'avg_clv']) AS metric,
        unnest([b.customers, b.delinq_rate, b.avg_return, b.net_credit_loss_rate, b.avg_clv]) AS baseline_value,
        unnest([p.customers, p.delinq_rate, p.avg_return, p.net_credit_loss_rate, p.avg_clv]) AS policy_value
    FROM policy_what_if b
    JOIN policy_what_if p ON b.scenario < p.scenario
)
