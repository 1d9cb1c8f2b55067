WITH months AS (
    SELECT date_trunc('month', ts) AS start, count(*) AS applications, count(income_monthly) AS incomes,
        median(income_monthly) / 1000 AS median_income_k
    FROM (SELECT DISTINCT * FROM loan_applications)
    GROUP BY ALL
)
SELECT strftime(m.start, '%Y-%m') AS month, m.applications, m.incomes, m.median_income_k,
    (m.median_income_k BETWEEN 10 AND 500) IS TRUE AS plausible,
    m.median_income_k / nullif(previous.median_income_k, 0) AS ratio_to_previous
FROM months m
LEFT JOIN months previous ON previous.start + INTERVAL 1 MONTH = m.start
