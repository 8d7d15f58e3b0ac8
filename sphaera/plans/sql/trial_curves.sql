WITH e AS {{unique_epochs}},
per AS (
  SELECT trial_id, count(*) AS n, min(val_loss) FILTER (WHERE NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS mv FROM e GROUP BY trial_id
), t AS (
  SELECT c.study_id, c.trial_number, coalesce(per.n > 0, false) AS has_steps, per.mv AS min_val_loss,
    (SELECT CAST(min(epoch) - 1 AS INTEGER) FROM e WHERE e.trial_id = c.trial_id AND e.val_loss = per.mv) AS min_step
  FROM {{current_trials}} c LEFT JOIN per USING (trial_id)
), best AS (
  SELECT study_id, arg_min(trial_number, (min_val_loss, trial_number)) AS bt FROM t WHERE min_val_loss IS NOT NULL GROUP BY study_id
)
SELECT t.*, coalesce(t.trial_number = best.bt, false) AS is_best FROM t LEFT JOIN best USING (study_id)
