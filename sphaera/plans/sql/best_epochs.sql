WITH u AS (
  SELECT trial_id, epoch, metric, v FROM {{unique_epochs}}
  UNPIVOT (v FOR metric IN (train_loss, train_acc, train_smape, train_nmae, train_mse, train_r2,
                            val_loss, val_acc, val_smape, val_nmae, val_mse, val_r2))
), s AS (
  SELECT *, CASE WHEN metric LIKE '%\_acc' ESCAPE '\' OR metric LIKE '%\_r2' ESCAPE '\' THEN -v ELSE v END AS sv FROM u
), k AS (
  SELECT trial_id, metric, min(sv) FILTER (WHERE NOT (CAST(v AS VARCHAR) ILIKE '%nan%')) AS best_sv FROM s GROUP BY trial_id, metric
)
SELECT k.trial_id, k.metric,
  (SELECT min_by(v, epoch) FROM s WHERE s.trial_id = k.trial_id AND s.metric = k.metric AND s.sv = k.best_sv) AS best_value,
  (SELECT CAST(min(epoch) AS INTEGER) FROM s WHERE s.trial_id = k.trial_id AND s.metric = k.metric AND s.sv = k.best_sv) AS best_epoch
FROM k
