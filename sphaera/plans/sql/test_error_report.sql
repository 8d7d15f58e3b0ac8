WITH r AS (SELECT * FROM {{score_test_split}} WHERE pred_scaled IS NOT NULL),
m AS (SELECT trial_id, avg(true_scaled) AS ybar FROM r GROUP BY trial_id)
SELECT trial_id, count(*) AS n_rows, avg(pow(true_scaled - pred_scaled, 2)) AS mse, sqrt(avg(pow(true_scaled - pred_scaled, 2))) AS rmse,
  avg(abs(true_scaled - pred_scaled)) AS mae,
  100.0 * avg(abs(true_scaled - pred_scaled) / abs(true_scaled)) FILTER (WHERE true_scaled <> 0) AS mape,
  CASE WHEN sum(pow(true_scaled - ybar, 2)) = 0 THEN CASE WHEN max(abs(true_scaled - pred_scaled)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(pow(true_scaled - pred_scaled, 2)) / sum(pow(true_scaled - ybar, 2)) END AS r2,
  min(true_scaled) AS y_min, max(true_scaled) AS y_max, avg(abs(true_raw - pred_raw)) AS mae_raw
FROM r JOIN m USING (trial_id) GROUP BY trial_id
