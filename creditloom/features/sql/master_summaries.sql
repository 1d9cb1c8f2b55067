-- uses: master_values
SELECT feature, feature_group,
    count(value) AS n_values,
    favg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM master_values
GROUP BY feature, feature_group
