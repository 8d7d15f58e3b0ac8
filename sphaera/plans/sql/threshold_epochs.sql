WITH h AS (SELECT * FROM {{unique_epochs}} WHERE val_nmae <= 3.0 AND NOT (CAST(val_nmae AS VARCHAR) ILIKE '%nan%'))
SELECT trial_id, epoch, val_nmae, elapsed_min, epoch = min(epoch) OVER (PARTITION BY trial_id) AS is_first FROM h
