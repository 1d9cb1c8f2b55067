-- uses: banded_mart
SELECT
    IF(grouping(m.risk_grade) = 1, '(all)', ifnull(m.risk_grade, '(null)')) AS risk_grade,
    IF(grouping(m.primary_product) = 1, '(all)', ifnull(m.primary_product, '(null)')) AS primary_product,
    IF(grouping(m.acquisition_channel) = 1, '(all)', ifnull(m.acquisition_channel, '(null)')) AS acquisition_channel,
    ifnull(m.tenure_band, '(all)') AS tenure_band,
    count(*) AS customers,
    count(*) FILTER (is_delinquent = 1) AS delinquent,
    sum(risk_adjusted_return::DECIMAL(38, 2))::DOUBLE AS total_return,
    total_return / customers AS avg_return
FROM banded_mart m
WHERE risk_adjusted_return IS NOT NULL
GROUP BY CUBE (m.risk_grade, m.primary_product, m.acquisition_channel, m.tenure_band)
HAVING total_return < 0 AND grouping(m.risk_grade, m.primary_product, m.acquisition_channel, m.tenure_band) < 15
