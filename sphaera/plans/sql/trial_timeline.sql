SELECT study_id, trial_number, state, datetime_start, datetime_complete,
  (epoch_us(datetime_complete) - epoch_us(datetime_start)) / 6e7 AS duration_min
FROM {{current_trials}}
