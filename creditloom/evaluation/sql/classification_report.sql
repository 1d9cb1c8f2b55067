-- uses: usable_scores
WITH classes AS (
    SELECT model_id, ['Good', 'Bad'][class + 1] AS report_row,
        ifnull(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS precision,
        ifnull(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS recall,
        IF(recall > 0, 2 / (1 / precision + 1 / recall), 0) AS f1,
        count(*) FILTER (outcome = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM usable_scores)
    GROUP BY model_id, class
)
SELECT model_id, report_row, round(COLUMNS('precision|recall|f1') + 1e-8, 2), support::BIGINT AS support
FROM (
    FROM classes
    UNION ALL
    SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM classes GROUP BY model_id
    UNION ALL
    SELECT model_id, 'weighted avg', sum(COLUMNS('precision|recall|f1') * support) / sum(support), sum(support)
    FROM classes GROUP BY model_id
    UNION ALL
    SELECT model_id, 'accuracy', NULL, NULL, avg((outcome = predicted)::INT), count(*)
    FROM usable_scores GROUP BY model_id
)
