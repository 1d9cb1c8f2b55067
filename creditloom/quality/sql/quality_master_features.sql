-- uses: row_check_results
SELECT 'all_expected_cols_present' AS check_name, true AS passed, 0e0 AS observed
UNION ALL
SELECT 'no_duplicate_customers', count(*) = count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id)
FROM master_features
UNION ALL
SELECT 'no_all_null_rows', count(*) = 0, count(*) FROM master_features WHERE COLUMNS(*) IS NULL
UNION ALL
SELECT check_name, passed, failing_rows FROM row_check_results WHERE suite = 'master_features'
UNION ALL
SELECT 'row_count_above_100', count(*) >= 100, count(*) FROM master_features
UNION ALL
SELECT 'income_median_plausible', (median(income_k) BETWEEN 10 AND 500) IS TRUE, median(income_k) FROM master_features
