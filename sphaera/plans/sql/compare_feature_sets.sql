WITH r AS (
  SELECT s.feature_set, rep.*, row_number() OVER (PARTITION BY s.feature_set ORDER BY rep.val_loss ASC NULLS LAST, rep.study_id, rep.trial_number) AS rn
  FROM {{study_report}} rep JOIN studies s USING (study_id)
  WHERE s.kind = 'tuning' AND s.feature_set IN ('X1', 'X2', 'X3', 'X4')
), k AS (SELECT * FROM r WHERE rn <= 10),
o AS (SELECT min(nparams) AS min_params, max(nparams) AS max_params, min(nmae) AS best_nmae FROM k)
SELECT feature_set, study_id, trial_number, duration, nmae, nparams,
  CASE WHEN max_params = min_params THEN 125.0 ELSE 50 + 150.0 * (nparams - min_params) / (max_params - min_params) END AS marker_size,
  best_nmae, min_params, CAST(floor((min_params + max_params) / 2) AS BIGINT) AS mid_params, max_params
FROM k, o
