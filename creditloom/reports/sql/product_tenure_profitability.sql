-- uses: banded_mart
SELECT primary_product, tenure_band,
    count(*) AS customers,
    100 * sum(is_delinquent) / count(*) AS delinquency_pct,
    favg(risk_adjusted_return) AS avg_return,
    fsum(risk_adjusted_return) AS total_return,
    avg_return < 0 AS loss_making
FROM banded_mart
GROUP BY primary_product, tenure_band
