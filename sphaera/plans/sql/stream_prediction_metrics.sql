SELECT trial_id, count(*) AS n_rows, avg(e * e) AS mse, avg(abs(e)) AS mae, any_value(r.r2) AS r2
FROM {{scored_predictions}} JOIN {{trial_r2}} r USING (trial_id) GROUP BY trial_id
