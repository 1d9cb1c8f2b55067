-- uses: usable_scores
SELECT model_id, 10 * least(floor(10 * probability), 9)::INT AS band_from_pct,
    count(*) AS rows_used,
    favg(probability) AS predicted_rate,
    avg(outcome) AS observed_rate,
    favg((probability - outcome) ** 2) AS brier_score
FROM usable_scores
GROUP BY ALL
