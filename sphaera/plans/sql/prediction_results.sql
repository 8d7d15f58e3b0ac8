-- The test rows of score_test_split for the best complete trial of each study, beside the clean sample's columns.
WITH scored AS {{score_test_split}}, clean AS {{clean_samples}}, trials_now AS {{current_trials}},
best AS (
  SELECT DISTINCT ON (study_id) study_id, trial_id
  FROM trials_now
  WHERE state = 'COMPLETE' AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan' AND trial_id IN (SELECT trial_id FROM weights)
  ORDER BY study_id, value, trial_id
)
SELECT b.study_id, b.trial_id, c.sample_id, c.zen, c.azi, c.x, c.y, c.z, c.ufac, c.sph, c.f_1,
  s.true_scaled AS true_value, s.pred_scaled AS predicted_value,
  printf('%.6e', c.f_1) AS y_test_original, printf('%.6e', s.pred_raw) AS y_pred_original
FROM scored s JOIN best b USING (trial_id) JOIN clean c USING (sample_id)
