-- One row per prediction_id, NaN truth or prediction left out, with y, p and e = y - p.
SELECT *, true_value AS y, predicted_value AS p, true_value - predicted_value AS e
FROM (SELECT DISTINCT ON (prediction_id) * FROM predictions ORDER BY prediction_id)
WHERE NOT (CAST(true_value AS VARCHAR) ILIKE '%nan%') AND NOT (CAST(predicted_value AS VARCHAR) ILIKE '%nan%')
