-- uses: master_features
SELECT * EXCLUDE (total_shortfall, age, income_monthly, is_delinquent) FROM master_features
