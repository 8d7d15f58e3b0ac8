WITH c AS {{current_trials}}
SELECT s.study_id, count(c.trial_id) AS n_trials,
  count(c.trial_id) FILTER (WHERE c.state = 'COMPLETE') AS n_complete,
  count(c.trial_id) FILTER (WHERE c.state = 'PRUNED') AS n_pruned,
  count(c.trial_id) FILTER (WHERE c.state = 'FAIL') AS n_fail,
  count(c.trial_id) FILTER (WHERE c.state = 'RUNNING') AS n_running
FROM studies s LEFT JOIN c USING (study_id) GROUP BY s.study_id
