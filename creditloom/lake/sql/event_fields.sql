-- Every topic's columns with their JSON key, their kind and, where there is one, their closed list.
SELECT topic, field, IF(field = 'ts', 'timestamp', field) AS json_key, kind, allowed
FROM (
    SELECT topic, unnest(fields) AS field, kind, allowed
    FROM (VALUES
        ('loan_applications', ['event_id', 'customer_id', 'origination_date'], 'text', NULL),
        ('loan_applications', ['event_type'], 'text', ['loan_application']),
        ('loan_applications', ['employment_type'], 'text', ['salaried', 'self_employed', 'gig', 'unemployed']),
        ('loan_applications', ['city_tier'], 'text', ['tier1', 'tier2', 'tier3']),
        ('loan_applications', ['loan_product'], 'text', ['personal', 'bnpl', 'sme_working_capital']),
        ('loan_applications', ['origination_channel'], 'text', ['app', 'web', 'agent', 'partner']),
        ('loan_applications', ['approval_status'], 'text', ['approved', 'rejected', 'manual_review']),
        ('loan_applications', ['risk_grade'], 'text', ['A', 'B', 'C', 'D', 'E']),
        ('loan_applications', ['ts'], 'timestamp', NULL),
        ('loan_applications', ['age', 'loan_tenure_months'], 'integer', NULL),
        ('loan_applications', ['income_monthly', 'credit_score_proxy', 'loan_amount', 'interest_rate',
                               'cost_of_acquisition_inr', 'approval_turnaround_days'], 'double', NULL),
        ('repayments', ['event_id', 'customer_id', 'loan_id'], 'text', NULL),
        ('repayments', ['event_type'], 'text', ['repayment']),
        ('repayments', ['payment_mode'], 'text', ['upi', 'netbanking', 'auto_debit', 'cash']),
        ('repayments', ['ts', 'emi_due_date'], 'timestamp', NULL),
        ('repayments', ['days_past_due'], 'integer', NULL),
        ('repayments', ['emi_amount', 'amount_paid'], 'double', NULL),
        ('repayments', ['is_partial'], 'boolean', NULL),
        ('behavioral_signals', ['event_id', 'customer_id'], 'text', NULL),
        ('behavioral_signals', ['event_type'], 'text', ['behavioral_signal']),
        ('behavioral_signals', ['ts'], 'timestamp', NULL),
        ('behavioral_signals', ['num_spending_shocks', 'app_login_frequency', 'missed_bill_payments'], 'integer', NULL),
        ('behavioral_signals', ['avg_monthly_balance', 'balance_volatility', 'cash_flow_ratio'], 'double', NULL)
    ) AS listed(topic, fields, kind, allowed)
)
