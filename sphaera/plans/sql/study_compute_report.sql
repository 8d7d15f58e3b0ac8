WITH n AS (SELECT trial_id, count(*) AS e FROM {{unique_epochs}} GROUP BY trial_id)
SELECT study_id, state, count(*) AS n_trials, CAST(coalesce(sum(n.e), 0) AS BIGINT) AS n_epochs,
  sum((epoch_us(datetime_complete) - epoch_us(datetime_start)) / 6e7) AS total_minutes,
  coalesce(sum(n.e), 0) / count(*) AS mean_epochs
FROM {{current_trials}} c LEFT JOIN n USING (trial_id) GROUP BY study_id, state
