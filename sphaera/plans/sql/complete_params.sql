-- Parameters of complete trials with a value, one row per (trial, parameter).
SELECT study_id, trial_number, parameter, num_value AS num, text_value AS text, objective FROM {{param_slices}}
