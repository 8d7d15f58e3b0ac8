WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM predictions ORDER BY prediction_id),
j AS (
  SELECT p.prediction_id, p.trial_id, c.zen, c.azi, r.radius_label, r.r
  FROM p JOIN {{clean_samples}} c ON c.sample_id = p.sample_id AND c.dataset = 'X3',
  LATERAL (VALUES (1, TRY_CAST(regexp_replace(p.y_test_original, '^\s+|\s+$', '', 'g') AS DOUBLE)),
                  (2, TRY_CAST(regexp_replace(p.y_pred_original, '^\s+|\s+$', '', 'g') AS DOUBLE))) r(radius_label, r)
)
SELECT prediction_id, CAST(radius_label AS INTEGER) AS radius_label, trial_id, r,
  r * sin(zen) * cos(azi) AS x, r * sin(zen) * sin(azi) AS y, r * cos(zen) AS z
FROM j WHERE r IS NOT NULL AND NOT (CAST(r AS VARCHAR) ILIKE '%nan%')
