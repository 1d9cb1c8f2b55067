-- uses: mart_portfolio
SELECT (row_number() OVER (ORDER BY risk_grade NULLS LAST))::INT AS row_no, risk_grade,
    count(*) AS customers,
    round(100 * sum(is_delinquent) / count(*) + 1e-9, 1) AS delinquency_pct,
    round(favg(risk_adjusted_return)) AS avg_return,
    round(favg(customer_ltv_proxy)) AS avg_clv,
    assessment
FROM mart_portfolio
LEFT JOIN (VALUES
    ('A', 'Prime — Expand'), ('B', 'Near-Prime — Grow'), ('C', 'Subprime — Price Higher'),
    ('D', 'High Risk — Restrict'), ('E', 'Very High — Suspend')
) AS advice(risk_grade, assessment) USING (risk_grade)
GROUP BY risk_grade, assessment
