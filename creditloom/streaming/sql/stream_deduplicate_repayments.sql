SELECT DISTINCT * FROM repayments
