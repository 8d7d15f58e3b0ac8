WITH c AS (SELECT * FROM {{current_trials}} WHERE state IN ('COMPLETE', 'PRUNED')),
best AS (
  SELECT trial_id, min(val_nmae) FILTER (WHERE NOT (CAST(val_nmae AS VARCHAR) ILIKE '%nan%')) AS nmae, max(val_r2) FILTER (WHERE NOT (CAST(val_r2 AS VARCHAR) ILIKE '%nan%')) AS r2
  FROM {{unique_epochs}} GROUP BY trial_id
)
SELECT c.study_id, c.trial_number, c.width_type AS st, m.n_params AS nparams, c.hidden_units AS nhu, c.hidden_layers AS nhl,
  c.lr, c.batch_size AS bs, c.weight_decay AS wd, c.drop_out AS "do", best.nmae, best.r2, c.value AS val_loss,
  (epoch_us(c.datetime_complete) - epoch_us(c.datetime_start)) / 6e7 AS duration
FROM c JOIN {{model_sizes}} m USING (trial_id) LEFT JOIN best USING (trial_id)
