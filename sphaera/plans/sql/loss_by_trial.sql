WITH r AS {{study_report}}
SELECT study_id, trial_number, val_loss, duration,
  min(val_loss) FILTER (WHERE (val_loss IS NOT NULL AND NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%'))) OVER (PARTITION BY study_id) AS study_min_loss
FROM r
