-- uses: mart_portfolio
WITH members AS (
    SELECT cohort_quarter,
        date_diff('month', TRY_CAST(origination_date AS TIMESTAMP),
            (SELECT min(ts) FROM repayments WHERE customer_id = m.customer_id AND days_past_due > 30)) AS age
    FROM mart_portfolio m
    WHERE customer_id IS NOT NULL AND cohort_quarter <> '-Q'
)
SELECT cohort_quarter, months_on_book,
    count(*) AS cohort_customers,
    count(age) FILTER (greatest(age, 0) = months_on_book) AS newly_late,
    count(age) FILTER (age <= months_on_book) AS cumulative_late,
    100 * cumulative_late / cohort_customers AS cumulative_pct
FROM (SELECT DISTINCT cohort_quarter, greatest(age, 0)::INT AS months_on_book FROM members WHERE age IS NOT NULL)
JOIN members USING (cohort_quarter)
GROUP BY cohort_quarter, months_on_book
