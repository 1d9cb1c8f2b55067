WITH months AS (
    SELECT loan_id, date_trunc('month', emi_due_date) AS due, max(days_past_due) AS worst,
        CASE WHEN worst > 60 THEN 'dpd_60_plus' WHEN worst > 30 THEN 'dpd_31_60' WHEN worst > 0 THEN 'dpd_1_30'
            WHEN worst <= 0 THEN 'on_time' ELSE 'unknown' END AS bucket
    FROM repayments
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id, due
)
SELECT earlier.bucket AS from_bucket, coalesce(later.bucket, 'no_payment') AS to_bucket, count(*) AS loan_months,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.bucket) AS roll_rate
FROM months earlier
LEFT JOIN months later ON later.loan_id = earlier.loan_id AND later.due = earlier.due + INTERVAL 1 MONTH
WHERE earlier.due < (SELECT max(due) FROM months)
GROUP BY earlier.bucket, later.bucket
