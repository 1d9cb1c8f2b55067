-- uses: dim_customers, fact_repayments
SELECT * EXCLUDE (k, total_applications, last_seen_date, originated_on, earned, worth),
    round(earned + sign(earned) * 1e-8, 2) AS risk_adjusted_return,
    round(worth + sign(worth) * 1e-8, 2) AS customer_ltv_proxy
FROM (
    SELECT *,
        IF(length(origination_date) = 10, try_strptime(origination_date, '%Y-%m-%d'), NULL) AS originated_on,
        ifnull(strftime(originated_on, '%Y-Q') || quarter(originated_on), '-Q') AS cohort_quarter,
        ((max_dpd > 30 OR risk_grade IN ('D', 'E')) IS TRUE)::INT AS is_delinquent,
        loan_amount * (interest_rate * loan_tenure_months / 1200 - 0.4 * is_delinquent)
            - cost_of_acquisition_inr AS earned,
        income_monthly * loan_tenure_months / IF(is_delinquent = 1, 2000, 1000) AS worth
    FROM dim_customers c,
    LATERAL (
        SELECT greatest(count(*), 1) AS k,
            ifnull(favg(avg_monthly_balance), 0) AS avg_balance,
            ifnull(favg(balance_volatility), 0) AS avg_balance_volatility,
            ifnull(favg(cash_flow_ratio), 1) AS avg_cash_flow_ratio,
            ifnull(max(num_spending_shocks), 0) AS max_spending_shocks,
            ifnull(max(missed_bill_payments), 0) AS missed_bills
        FROM behavioral_signals WHERE customer_id = c.customer_id
    ),
    LATERAL (
        SELECT k * count(loan_id) AS total_emis,
            k * count(*) FILTER (dpd_bucket <> 'on_time') AS delinquent_emis,
            k * ifnull(fsum(shortfall), 0) AS total_shortfall,
            ifnull(avg(days_past_due), 0) AS avg_dpd,
            ifnull(max(days_past_due), 0) AS max_dpd,
            ifnull(avg((is_partial IS TRUE)::INT), 0) AS partial_payment_rate
        FROM fact_repayments WHERE customer_id = c.customer_id
    )
)
