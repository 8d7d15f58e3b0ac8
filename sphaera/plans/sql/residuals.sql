SELECT prediction_id, trial_id, sample_id, y, p, e AS residual, r.r2
FROM {{scored_predictions}} JOIN {{trial_r2}} r USING (trial_id)
