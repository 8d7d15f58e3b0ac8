SELECT trial_id, count(*) AS n_rows, count(*) FILTER (WHERE abs(e) < 0.1) AS n_within,
  100.0 * count(*) FILTER (WHERE abs(e) < 0.1) / count(*) AS acc
FROM {{scored_predictions}} GROUP BY trial_id
