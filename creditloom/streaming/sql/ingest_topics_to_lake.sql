-- uses: judged_lines
SELECT topic, strftime(moments['ts'], '%Y') AS year, strftime(moments['ts'], '%m') AS month,
    count(*) AS row_count,
    count(DISTINCT texts['event_id']) AS distinct_events,
    min(moments['ts']) AS first_ts,
    max(moments['ts']) AS last_ts
FROM judged_lines
WHERE reason IS NULL
GROUP BY ALL
