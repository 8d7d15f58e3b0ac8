WITH u AS (SELECT DISTINCT ON (prediction_id) * FROM predictions ORDER BY prediction_id),
skipped AS (SELECT trial_id, count(*) FILTER (WHERE (CAST(true_value AS VARCHAR) ILIKE '%nan%') OR (CAST(predicted_value AS VARCHAR) ILIKE '%nan%')) AS n_skipped FROM u GROUP BY trial_id),
s AS (
  SELECT *, TRY_CAST(regexp_replace(y_test_original, '^\s+|\s+$', '', 'g') AS DOUBLE) AS a,
            TRY_CAST(regexp_replace(y_pred_original, '^\s+|\s+$', '', 'g') AS DOUBLE) AS b
  FROM {{scored_predictions}}
)
SELECT s.trial_id, count(*) AS n_rows, any_value(k.n_skipped) AS n_skipped, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  avg(abs(e)) AS mae, 100.0 * avg(abs(e) / abs(y)) FILTER (WHERE y <> 0) AS mape, any_value(r.r2) AS r2,
  min(y) AS y_min, max(y) AS y_max, avg(abs(a - b)) FILTER (WHERE (a IS NOT NULL AND NOT (CAST(a AS VARCHAR) ILIKE '%nan%' OR CAST(a AS VARCHAR) ILIKE '%inf%')) AND (b IS NOT NULL AND NOT (CAST(b AS VARCHAR) ILIKE '%nan%' OR CAST(b AS VARCHAR) ILIKE '%inf%'))) AS mae_raw
FROM s JOIN {{trial_r2}} r USING (trial_id) JOIN skipped k USING (trial_id)
GROUP BY s.trial_id
