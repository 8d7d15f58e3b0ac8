WITH e AS {{unique_epochs}},
f AS (
  SELECT trial_id, count(*) AS n,
    min(epoch) FILTER (WHERE val_nmae <= 3.0 AND NOT (CAST(val_nmae AS VARCHAR) ILIKE '%nan%')) AS first_epoch
  FROM e GROUP BY trial_id
), fm AS (
  SELECT f.trial_id, f.first_epoch, e.elapsed_min FROM f LEFT JOIN e ON e.trial_id = f.trial_id AND e.epoch = f.first_epoch
)
SELECT c.study_id, count(*) AS n_trials, count(fm.first_epoch) AS n_reaching, CAST(min(fm.first_epoch) AS INTEGER) AS min_epoch,
  min(fm.elapsed_min) AS min_minutes, avg(fm.elapsed_min) AS mean_minutes
FROM {{current_trials}} c JOIN fm USING (trial_id) GROUP BY c.study_id
