WITH s AS {{scored_predictions}},
b AS (
  SELECT s.*, (row_number() OVER (PARTITION BY s.trial_id ORDER BY s.prediction_id) - 1) // c.batch_size AS batch
  FROM s JOIN {{current_trials}} c ON c.trial_id = s.trial_id WHERE c.batch_size > 0
), per_batch AS (
  SELECT trial_id, batch,
    avg(CASE WHEN abs(e) < 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END) AS loss, avg(e * e) AS mse,
    100.0 * avg(abs(e) / ((abs(p) + abs(y)) / 2)) FILTER (WHERE abs(p) + abs(y) > 0) AS smape,
    100.0 * avg(abs(e)) / nullif(avg(abs(y)), 0) AS nmae
  FROM b GROUP BY trial_id, batch
), pooled AS (
  SELECT b.trial_id, 100.0 * count(*) FILTER (WHERE abs(e) < 0.1) / count(*) AS acc, count(*) AS n_rows
  FROM b GROUP BY b.trial_id
)
SELECT p.trial_id, avg(loss) AS loss, avg(mse) AS mse, avg(smape) AS smape, avg(nmae) AS nmae,
  any_value(pooled.acc) AS acc, any_value(r.r2) AS r2, any_value(pooled.n_rows) AS n_rows, count(*) AS n_batches
FROM per_batch p JOIN pooled USING (trial_id) JOIN {{trial_r2}} r USING (trial_id)
GROUP BY p.trial_id
