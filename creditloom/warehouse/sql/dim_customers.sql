SELECT customer_id,
    max(COLUMNS(['age', 'income_monthly', 'employment_type', 'city_tier', 'credit_score_proxy', 'risk_grade',
                 'loan_amount', 'loan_tenure_months', 'interest_rate', 'cost_of_acquisition_inr'])),
    max(origination_channel) AS acquisition_channel,
    max(loan_product) AS primary_product,
    max(ts::DATE) AS last_seen_date,
    min(origination_date) AS origination_date,
    count(*) AS total_applications,
    count(*) FILTER (approval_status = 'approved') AS approved_count,
    favg(approval_turnaround_days) AS avg_approval_turnaround_days
FROM loan_applications
GROUP BY customer_id
