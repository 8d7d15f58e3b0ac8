WITH c AS (SELECT * FROM {{current_trials}} WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%'))
SELECT study_id, trial_number, parameter, num_value, text_value, objective FROM (
  SELECT study_id, trial_number, 'lr' AS parameter, lr AS num_value, NULL AS text_value, value AS objective FROM c
  UNION ALL SELECT study_id, trial_number, 'batch_size', batch_size, NULL, value FROM c
  UNION ALL SELECT study_id, trial_number, 'weight_decay', weight_decay, NULL, value FROM c
  UNION ALL SELECT study_id, trial_number, 'hidden_layers', hidden_layers, NULL, value FROM c
  UNION ALL SELECT study_id, trial_number, 'hidden_units', hidden_units, NULL, value FROM c
  UNION ALL SELECT study_id, trial_number, 'width_type', NULL, width_type, value FROM c
  UNION ALL SELECT study_id, trial_number, 'drop_out', drop_out, NULL, value FROM c
) WHERE num_value IS NOT NULL OR text_value IS NOT NULL
