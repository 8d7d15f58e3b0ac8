WITH r AS (
  SELECT s.feature_set, rep.*, row_number() OVER (PARTITION BY s.feature_set ORDER BY rep.val_loss ASC NULLS LAST, rep.study_id, rep.trial_number) AS rank
  FROM {{study_report}} rep JOIN studies s USING (study_id)
)
SELECT feature_set, CAST(rank AS INTEGER) AS rank, study_id, trial_number, val_loss, nmae, duration FROM r WHERE rank <= 10
