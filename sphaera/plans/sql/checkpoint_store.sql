WITH w AS (SELECT DISTINCT ON (trial_id, epoch, layer) * FROM weights ORDER BY trial_id, epoch, layer),
c AS {{current_trials}},
k AS (SELECT w.trial_id, max(w.epoch) AS epoch FROM w JOIN c USING (trial_id) GROUP BY w.trial_id)
SELECT w.trial_id, w.layer, c.study_id, w.epoch, w.n_in, w.n_out, w.weight, w.bias
FROM w JOIN k USING (trial_id, epoch) JOIN c USING (trial_id)
