WITH s AS {{angular_scored}}, m AS (SELECT trial_id, ufac, avg(y) AS ybar FROM s GROUP BY trial_id, ufac)
SELECT trial_id, ufac, count(*) AS n_rows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
  CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / sum((y - ybar) * (y - ybar)) END AS r2
FROM s JOIN m USING (trial_id, ufac) GROUP BY trial_id, ufac
