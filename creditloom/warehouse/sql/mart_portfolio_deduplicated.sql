WITH loan_applications AS (SELECT DISTINCT * FROM loan_applications),
    repayments AS (SELECT DISTINCT * FROM repayments),
    behavioral_signals AS (SELECT DISTINCT * FROM behavioral_signals)
SELECT m.* REPLACE (
    total_emis // k AS total_emis,
    delinquent_emis // k AS delinquent_emis,
    total_shortfall / k AS total_shortfall
)
FROM {mart_portfolio} m,
LATERAL (SELECT greatest(count(*), 1) AS k FROM behavioral_signals WHERE customer_id = m.customer_id)
