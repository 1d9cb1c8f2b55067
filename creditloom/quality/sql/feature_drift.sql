-- uses: master_features, model_features
WITH dated AS (
    SELECT m.*, IF(p.cohort_quarter = '-Q', NULL, TRY_CAST(p.origination_date AS DATE)) AS day
    FROM master_features m JOIN mart_portfolio p ON m.customer_id IS NOT DISTINCT FROM p.customer_id
), sided AS (
    SELECT feature, round(value + sign(value) * 1e-8, 6) AS value,
        (day > (SELECT list(day ORDER BY day NULLS LAST)[(4 * count(day) + 4) // 5] FROM dated)) IS TRUE AS is_later
    FROM (SELECT day, COLUMNS(* EXCLUDE (customer_id, day))::DOUBLE FROM dated)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (day))))
    WHERE feature IN (SELECT feature FROM model_features)
), deciles AS (
    SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM sided WHERE NOT is_later GROUP BY feature
), bands AS (
    SELECT feature, value IS NULL AS is_missing, len(list_filter(cuts, lambda cut: value > cut + 1e-8)) AS cuts_below,
        len(list_filter(cuts, lambda cut: abs(value - cut) <= 1e-8)) AS cuts_met,
        count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later
    FROM sided JOIN deciles USING (feature) GROUP BY ALL
)
SELECT feature, sum(earlier)::BIGINT AS earlier_rows, sum(later)::BIGINT AS later_rows,
    IF(later_rows > 0, sum((q - p) * (ln(q) - ln(p))), NULL) AS psi,
    ['stable', 'watch', 'shifted'][1 + (psi >= 0.1)::INT + (psi >= 0.25)::INT] AS verdict
FROM (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY feature) AS q
    FROM bands
)
GROUP BY feature
