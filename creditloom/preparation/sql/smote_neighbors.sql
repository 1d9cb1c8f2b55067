-- uses: time_aware_split, matrix_values
WITH minority AS (
    SELECT customer_id, list(value ORDER BY feature) AS vector
    FROM matrix_values
    WHERE customer_id IN (SELECT customer_id FROM time_aware_split WHERE split = 'train')
        AND is_delinquent = (SELECT (avg(is_delinquent) <= 0.5)::INT FROM time_aware_split WHERE split = 'train')
    GROUP BY customer_id
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 6), neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.customer_id, b.customer_id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM minority a
    JOIN minority b ON a.customer_id <> b.customer_id
)
QUALIFY neighbor_rank <= 5
