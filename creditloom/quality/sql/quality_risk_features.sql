-- uses: row_check_results
SELECT check_name, passed, failing_rows FROM row_check_results WHERE suite = 'risk_features'
UNION ALL
SELECT 'label_not_all_zeros', EXISTS (FROM risk_features WHERE label = 1), NULL
UNION ALL
SELECT 'label_not_all_ones', EXISTS (FROM risk_features WHERE label = 0), NULL
