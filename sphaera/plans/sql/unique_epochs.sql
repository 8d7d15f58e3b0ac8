SELECT DISTINCT ON (trial_id, epoch) * FROM epochs ORDER BY trial_id, epoch
