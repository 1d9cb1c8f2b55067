-- uses: mart_portfolio
SELECT (row_number() OVER (ORDER BY place NULLS LAST, acquisition_channel NULLS LAST))::INT AS row_no,
    acquisition_channel,
    ifnull(title, acquisition_channel) AS channel,
    count(*) AS customers,
    round(favg(cost_of_acquisition_inr)) AS avg_cac,
    printf('%.1f days', favg(avg_approval_turnaround_days) + 1e-9) AS turnaround,
    round(100 * sum(is_delinquent) / count(*) + 1e-9, 1) AS delinquency_pct,
    round(favg(risk_adjusted_return)) AS avg_return,
    unit_economics
FROM mart_portfolio
LEFT JOIN (VALUES
    (1, 'app', 'App (Direct)', 'Best'), (2, 'web', 'Web', 'Good'),
    (3, 'agent', 'Agent', 'Marginal'), (4, 'partner', 'Partner', 'Surprising')
) AS known(place, code, title, unit_economics) ON code = lower(acquisition_channel)
GROUP BY acquisition_channel, place, title, unit_economics
