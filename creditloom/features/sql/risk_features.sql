-- uses: mart_portfolio
SELECT customer_id, credit_score_proxy, avg_dpd, max_dpd, delinquent_emis, total_shortfall, partial_payment_rate,
    total_emis,
    1 + len(list_filter([600, 650, 700, 750], lambda cut: credit_score_proxy >= cut))::INT AS credit_band,
    IF(total_emis > 0, round(delinquent_emis / total_emis + 1e-8, 4), NULL) AS delinquency_ratio,
    (max_dpd <> 0)::INT + len(list_filter([7, 30, 60], lambda cut: max_dpd > cut))::INT AS max_dpd_bucket,
    IF(total_emis > 0, round(total_shortfall / total_emis + sign(total_shortfall) * 1e-8, 2), NULL)
        AS avg_shortfall_per_emi,
    list_position(['A', 'B', 'C', 'D', 'E'], risk_grade) AS risk_grade_encoded,
    is_delinquent AS label
FROM mart_portfolio
