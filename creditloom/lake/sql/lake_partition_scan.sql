-- uses: all_events
SELECT topic, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
    count(*) AS row_count,
    count(*) - count(DISTINCT event_id) AS replayed_rows,
    count(DISTINCT customer_id) AS customers,
    count(*) - count(customer_id) AS null_customer_rows
FROM all_events
GROUP BY ALL
