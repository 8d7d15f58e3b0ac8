WITH s AS {{scored_predictions}}, m AS (SELECT trial_id, avg(y) AS ybar FROM s GROUP BY trial_id)
SELECT trial_id,
  CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / sum((y - ybar) * (y - ybar)) END AS r2
FROM s JOIN m USING (trial_id) GROUP BY trial_id
