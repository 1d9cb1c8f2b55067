-- uses: judged_lines
WITH loaded AS (
    SELECT topic, format('{}-Q{}', year(delivery_date), quarter(delivery_date)) AS delivery_quarter,
        texts['customer_id'] AS customer_id, moments['ts'] AS ts
    FROM judged_lines WHERE reason IS NULL
)
SELECT v.topic,
    (count(DISTINCT e.delivery_quarter) - 1)::INT AS table_version,
    v.delivery_quarter,
    count(*) FILTER (e.delivery_quarter = v.delivery_quarter) AS rows_added,
    count(*) AS row_count,
    count(DISTINCT e.customer_id) AS customers,
    max(e.ts) AS last_ts
FROM (SELECT DISTINCT topic, delivery_quarter FROM loaded) v
JOIN loaded e ON e.topic = v.topic AND e.delivery_quarter <= v.delivery_quarter
GROUP BY v.topic, v.delivery_quarter
