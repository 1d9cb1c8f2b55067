-- uses: quality_failing_customers
SELECT suite, r.check_name, count(f.check_name) = 0 AS passed, count(f.check_name) AS failing_rows
FROM row_rules r
LEFT JOIN quality_failing_customers f ON f.check_name = r.check_name
GROUP BY suite, r.check_name
