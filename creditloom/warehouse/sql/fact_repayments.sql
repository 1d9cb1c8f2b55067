SELECT * EXCLUDE (event_id, event_type, ts, emi_due_date),
    ts::DATE AS repayment_date,
    CASE
        WHEN days_past_due IS NULL OR days_past_due > 60 THEN 'dpd_60_plus'
        WHEN days_past_due > 30 THEN 'dpd_31_60'
        ELSE IF(days_past_due = 0, 'on_time', 'dpd_1_30')
    END AS dpd_bucket,
    emi_amount - amount_paid AS shortfall
FROM repayments
