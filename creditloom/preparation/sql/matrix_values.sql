-- uses: model_matrix
SELECT * FROM model_matrix
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, is_delinquent, is_complete))))
