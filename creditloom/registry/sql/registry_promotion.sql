-- uses: model_leaderboard
SELECT c.model_id, model_name, c.model_version, c.status AS old_status,
    CASE
        WHEN winner.model_id = c.model_id THEN 'champion'
        WHEN winner.model_id IS NOT NULL AND c.status = 'champion' THEN 'archived'
        ELSE c.status
    END AS new_status,
    new_status <> old_status AS changed
FROM model_cards c
LEFT JOIN (FROM model_leaderboard WHERE is_best AND status = 'challenger') winner USING (model_name)
