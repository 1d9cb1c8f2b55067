-- uses: mart_portfolio
SELECT (row_number() OVER (ORDER BY cohort_quarter))::INT AS row_no, cohort_quarter,
    count(*) AS customers,
    round(100 * sum(is_delinquent) / count(*) + 1e-9, 1) AS delinquency_pct,
    round(favg(risk_adjusted_return)) AS avg_return,
    trend
FROM mart_portfolio
JOIN (VALUES
    ('2025-Q1', 'Baseline'), ('2025-Q4', 'Spike'), ('2026-Q1', 'Recovery'), ('2026-Q2', 'Elevated')
) AS watched(cohort_quarter, trend) USING (cohort_quarter)
GROUP BY cohort_quarter, trend
