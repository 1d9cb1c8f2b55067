-- Some of the mart's figures, found by joining every repayment to every signal of its customer before aggregating.
SELECT c.customer_id,
    count(r.loan_id) AS total_emis,
    ifnull(avg(days_past_due), 0) AS avg_dpd,
    ifnull(fsum(emi_amount - amount_paid), 0) AS total_shortfall,
    ifnull(favg(cash_flow_ratio), 1) AS avg_cash_flow_ratio
FROM (SELECT DISTINCT customer_id FROM loan_applications) c
LEFT JOIN repayments r ON r.customer_id = c.customer_id
LEFT JOIN behavioral_signals s ON s.customer_id = c.customer_id
GROUP BY c.customer_id
