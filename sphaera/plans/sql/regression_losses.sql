SELECT trial_id, count(*) AS n_rows, avg(e * e) AS mse, avg(abs(e)) AS mae,
  avg(CASE WHEN abs(e) < 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END) AS smooth_l1
FROM {{scored_predictions}} GROUP BY trial_id
