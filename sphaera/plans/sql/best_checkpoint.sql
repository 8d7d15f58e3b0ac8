WITH e AS {{unique_epochs}},
saved AS (SELECT DISTINCT trial_id, epoch FROM weights),
b AS (
  SELECT trial_id, arg_min(epoch, (val_loss, epoch)) FILTER (WHERE NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS best_epoch,
    min(val_loss) FILTER (WHERE NOT (CAST(val_loss AS VARCHAR) ILIKE '%nan%')) AS best_val_loss
  FROM e GROUP BY trial_id
), bs AS (
  SELECT e.trial_id, arg_min(e.epoch, (e.val_loss, e.epoch)) AS best_saved_epoch
  FROM e JOIN saved USING (trial_id, epoch) WHERE NOT (CAST(e.val_loss AS VARCHAR) ILIKE '%nan%') GROUP BY e.trial_id
)
SELECT b.trial_id, CAST(b.best_epoch AS INTEGER) AS best_epoch, b.best_val_loss, CAST(bs.best_saved_epoch AS INTEGER) AS best_saved_epoch,
  EXISTS (SELECT 1 FROM saved s WHERE s.trial_id = b.trial_id AND s.epoch = b.best_epoch) AS has_checkpoint
FROM b LEFT JOIN bs USING (trial_id)
