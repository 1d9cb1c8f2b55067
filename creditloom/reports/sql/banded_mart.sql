-- uses: mart_portfolio
SELECT *,
    CASE
        WHEN loan_tenure_months <= 11 THEN 'under_12'
        WHEN loan_tenure_months <= 18 THEN '12_18'
        WHEN loan_tenure_months >= 24 AND loan_tenure_months <= 36 THEN '24_36'
        ELSE 'other'
    END AS tenure_band
FROM mart_portfolio
