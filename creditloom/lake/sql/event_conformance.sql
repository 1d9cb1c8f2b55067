-- uses: all_events, event_fields
SELECT topic, event_id, copies, list_sort(list(IF(text IS NULL, 'null:', 'domain:') || field)) AS violations
FROM (
    SELECT *, json_extract_string(body, '$.' || field) AS text
    FROM (SELECT topic, event_id, any_value(body) AS body, count(*) AS copies FROM all_events GROUP BY ALL)
    JOIN event_fields USING (topic)
)
WHERE text IS NULL OR NOT list_contains(allowed, text)
GROUP BY topic, event_id, copies
