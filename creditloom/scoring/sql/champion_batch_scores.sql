-- uses: tree_margins
SELECT * EXCLUDE (is_serving) FROM tree_margins WHERE is_serving
