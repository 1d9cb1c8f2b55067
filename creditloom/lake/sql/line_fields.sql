-- uses: event_fields
-- One row per JSON object among the lines and per column of its topic; text is null unless it is readable.
SELECT line_id, topic, field, allowed, json_kind = 'NULL' AS is_absent,
    CASE WHEN CASE kind
        WHEN 'text' THEN json_kind = 'VARCHAR'
        WHEN 'boolean' THEN json_kind = 'BOOLEAN'
        WHEN 'integer' THEN regexp_full_match(raw, '-?[0-9]+') AND TRY_CAST(raw AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(raw, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(TRY_CAST(raw AS DOUBLE))
        ELSE regexp_full_match(raw, '[0-9-]{10}T[0-9:]{8}([.][0-9]+)?(Z|[-+][0-9:]{2,5})?')
            AND TRY_CAST(left(raw, 19) AS TIMESTAMP) IS NOT NULL
    END THEN raw END AS text,
    CASE WHEN kind = 'timestamp' THEN
        TRY_CAST(regexp_extract(text, '^.{19}[.0-9]*') AS TIMESTAMP)
        - IF(contains(text[20:], '-'), -1, 1)
        * coalesce(TRY_CAST(nullif(regexp_extract(text[20:], '[-+](.*)', 1), '') || ':00' AS INTERVAL), INTERVAL 0 DAY)
    END AS moment
FROM (
    SELECT line_id, topic, field, kind, allowed,
        coalesce(json_type(body, '$.' || json_key), 'NULL') AS json_kind,
        json_extract_string(body, '$.' || json_key) AS raw
    FROM (SELECT *, IF(json_valid(line_text), line_text, 'null') AS body FROM topic_lines)
    JOIN event_fields USING (topic)
    WHERE json_type(body) = 'OBJECT'
)
