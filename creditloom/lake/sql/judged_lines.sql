-- uses: line_fields
SELECT line_id, topic, delivery_date, line_text, texts, moments, missing_fields, unreadable_fields,
    CASE
        WHEN texts IS NULL THEN 'malformed'
        WHEN len(missing_fields) > 0 THEN 'missing_field'
        WHEN len(unreadable_fields) > 0 THEN 'bad_type'
        WHEN is_off_list THEN 'bad_value'
    END AS reason
FROM topic_lines
LEFT JOIN (
    SELECT line_id,
        map_from_entries(list((field, text))) AS texts,
        map_from_entries(list((field, moment))) AS moments,
        coalesce(list(field ORDER BY field) FILTER (is_absent), []) AS missing_fields,
        coalesce(list(field ORDER BY field) FILTER (text IS NULL AND NOT is_absent), []) AS unreadable_fields,
        bool_or(NOT list_contains(allowed, text)) AS is_off_list
    FROM line_fields
    GROUP BY line_id
) USING (line_id)
WHERE topic IN (SELECT topic FROM event_fields) AND NOT regexp_full_match(line_text, '\s*')
