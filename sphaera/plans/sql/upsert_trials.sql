SELECT trial_id, study_id, trial_number, state, value, lr, batch_size, weight_decay, hidden_layers, hidden_units, width_type,
  drop_out, datetime_start, datetime_complete, updated_at, user_attrs
FROM {{current_trials}}
