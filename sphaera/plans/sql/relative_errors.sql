SELECT trial_id,
  100.0 * avg(abs(e) / ((abs(p) + abs(y)) / 2)) FILTER (WHERE abs(p) + abs(y) > 0) AS smape,
  100.0 * avg(abs(e)) / nullif(avg(abs(y)), 0) AS nmae,
  count(*) FILTER (WHERE abs(p) + abs(y) = 0) AS n_undefined
FROM {{scored_predictions}} GROUP BY trial_id
