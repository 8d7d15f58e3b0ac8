WITH c AS (SELECT * FROM {{current_trials}} WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%'))
SELECT study_id, trial_number, value,
  min(value) OVER (PARTITION BY study_id ORDER BY trial_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM c
