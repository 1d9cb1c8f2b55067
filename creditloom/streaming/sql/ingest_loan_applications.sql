-- uses: cast_application_lines
SELECT * EXCLUDE (missing_fields, unreadable_fields), strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month
FROM cast_application_lines
WHERE line_id IN (SELECT line_id FROM judged_lines WHERE reason IS NULL)
