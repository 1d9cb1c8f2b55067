-- uses: mart_portfolio
SELECT customer_id, acquisition_channel, primary_product, employment_type, city_tier, age, income_monthly,
    approved_count,
    list_position(['agent', 'partner', 'web', 'app'], acquisition_channel) AS channel_risk_score,
    list_position(['bnpl', 'personal', 'sme_working_capital'], primary_product) AS product_risk_score,
    list_position(['unemployed', 'gig', 'self_employed', 'salaried'], employment_type) AS employment_score,
    list_position(['tier3', 'tier2', 'tier1'], city_tier) AS city_tier_encoded,
    round(income_monthly / 1000 + sign(income_monthly) * 1e-8, 2) AS income_k,
    ['senior', 'mature', 'prime', 'young'][1 + len(list_filter([50, 35, 25], lambda cut: age < cut))] AS age_segment,
    is_delinquent AS label
FROM mart_portfolio
