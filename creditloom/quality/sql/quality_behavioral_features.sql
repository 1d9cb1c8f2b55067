-- uses: row_check_results
SELECT check_name, passed, failing_rows FROM row_check_results WHERE suite = 'behavioral_features'
