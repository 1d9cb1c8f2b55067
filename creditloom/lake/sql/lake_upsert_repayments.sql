-- uses: ingest_repayments
WITH delivered AS (
    SELECT * EXCLUDE (line_id, year, month) FROM ingest_repayments
    WHERE line_id IN (SELECT max(line_id) FROM ingest_repayments GROUP BY event_id)
)
SELECT DISTINCT *, 'kept' AS action FROM repayments WHERE event_id NOT IN (SELECT event_id FROM delivered)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM repayments)
UNION ALL
SELECT *, IF(event_id IN (SELECT event_id FROM repayments), 'updated', 'inserted')
FROM (FROM delivered EXCEPT FROM repayments)
