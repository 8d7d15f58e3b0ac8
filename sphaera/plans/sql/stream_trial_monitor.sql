WITH e AS {{unique_epochs}}
SELECT trial_id, count(*) AS n_epochs, CAST(max(epoch) AS INTEGER) AS last_epoch,
  min(val_loss) FILTER (WHERE NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS best_val_loss,
  CAST(arg_min(epoch, (val_loss, epoch)) FILTER (WHERE NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS INTEGER) AS best_epoch,
  CAST(min(epoch) FILTER (WHERE val_nmae <= 3.0 AND NOT (CAST(val_nmae AS VARCHAR) ILIKE '%nan%')) AS INTEGER) AS first_target_epoch,
  bool_or((CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS has_nan, max(logged_at) AS last_logged_at
FROM e GROUP BY trial_id
