SELECT DISTINCT ON (trial_id) * FROM trials ORDER BY trial_id, updated_at DESC
