WITH v AS (
  SELECT dataset, split, column_name, 'raw' AS units, value FROM {{long_values}}
  UNION ALL
  SELECT dataset, split, column_name, 'scaled' AS units, value FROM {{scaled_long_values}}
), q AS (
  SELECT dataset, split, column_name, units, count(*) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
), w AS (
  SELECT f.dataset, f.split, f.column_name, f.units,
    min(v.value) FILTER (WHERE v.value >= f.lower_fence) AS lw, max(v.value) FILTER (WHERE v.value <= f.upper_fence) AS uw,
    count(*) FILTER (WHERE v.value < f.lower_fence OR v.value > f.upper_fence) AS n_outliers
  FROM f JOIN v USING (dataset, split, column_name, units) GROUP BY ALL
)
SELECT f.dataset, f.split, f.column_name, f.units, f.n, f.q1, f.q2, f.q3, f.lower_fence, f.upper_fence,
  CASE WHEN w.lw > f.q1 THEN f.q1 ELSE w.lw END AS lower_whisker,
  CASE WHEN w.uw < f.q3 THEN f.q3 ELSE w.uw END AS upper_whisker,
  w.n_outliers
FROM f JOIN w USING (dataset, split, column_name, units)
