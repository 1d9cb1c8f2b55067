-- uses: time_aware_split
SELECT customer_id, split, is_delinquent,
    (COLUMNS(* EXCLUDE (customer_id, split, is_delinquent))
        - avg(COLUMNS(* EXCLUDE (customer_id, split, is_delinquent))) FILTER (split = 'train') OVER ())
    / ifnull(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (customer_id, split, is_delinquent))) FILTER (split = 'train') OVER (), 0), 1)
FROM (SELECT m.* EXCLUDE (is_complete), split FROM model_matrix m JOIN time_aware_split USING (customer_id))
