SELECT strftime(ts, '%Y-%m') AS month,
    CASE
        WHEN days_past_due IS NULL OR days_past_due > 60 THEN 'dpd_60_plus'
        WHEN days_past_due > 30 THEN 'dpd_31_60'
        ELSE IF(days_past_due = 0, 'on_time', 'dpd_1_30')
    END AS dpd_bucket,
    count(*) AS payments,
    count(*) FILTER (is_partial) AS partial_payments,
    coalesce(fsum(emi_amount), 0) AS total_due,
    coalesce(fsum(amount_paid), 0) AS total_paid,
    coalesce(fsum(emi_amount - amount_paid), 0) AS total_shortfall
FROM (SELECT DISTINCT * FROM repayments)
GROUP BY ALL
