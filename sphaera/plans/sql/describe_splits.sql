SELECT dataset, split, column_name, count(*) AS n, avg(value) AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std,
  min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {{long_values}}
GROUP BY dataset, split, column_name
