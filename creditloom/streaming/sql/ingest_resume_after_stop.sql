-- uses: judged_lines
SELECT run_no, runs.topic,
    count(line_id) FILTER (reason IS NULL AND first_run = run_no) AS rows_added,
    count(line_id) FILTER (reason IS NULL) AS rows_total,
    count(reason) AS rejected_total
FROM (SELECT DISTINCT topic, unnest([1, 2, 3]) AS run_no FROM event_fields) runs
LEFT JOIN (SELECT *, IF(delivery_date < DATE '2026-01-01', 1, 2) AS first_run FROM judged_lines) seen
    ON seen.topic = runs.topic AND first_run <= run_no
GROUP BY run_no, runs.topic
