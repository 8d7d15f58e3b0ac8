WITH c AS (SELECT * FROM {{current_trials}} WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')),
r AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY value, trial_number) AS rn FROM c)
SELECT study_id, trial_number, value, lr, batch_size, weight_decay, hidden_layers, hidden_units, width_type, drop_out
FROM r WHERE rn = 1
