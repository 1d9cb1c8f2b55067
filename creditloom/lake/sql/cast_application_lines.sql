-- uses: judged_lines
SELECT line_id,
    texts['event_id'] AS event_id,
    texts['event_type'] AS event_type,
    moments['ts'] AS ts,
    texts['customer_id'] AS customer_id,
    texts['age']::BIGINT AS age,
    texts['income_monthly']::DOUBLE AS income_monthly,
    texts['employment_type'] AS employment_type,
    texts['city_tier'] AS city_tier,
    texts['credit_score_proxy']::DOUBLE AS credit_score_proxy,
    texts['loan_amount']::DOUBLE AS loan_amount,
    texts['loan_tenure_months']::BIGINT AS loan_tenure_months,
    texts['loan_product'] AS loan_product,
    texts['interest_rate']::DOUBLE AS interest_rate,
    texts['origination_channel'] AS origination_channel,
    texts['approval_status'] AS approval_status,
    texts['risk_grade'] AS risk_grade,
    texts['origination_date'] AS origination_date,
    texts['cost_of_acquisition_inr']::DOUBLE AS cost_of_acquisition_inr,
    texts['approval_turnaround_days']::DOUBLE AS approval_turnaround_days,
    missing_fields,
    unreadable_fields
FROM judged_lines
WHERE topic = 'loan_applications' AND texts IS NOT NULL
