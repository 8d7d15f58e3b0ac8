SELECT dataset, column_name, 'robust' AS method, quantile_cont(value, 0.5) AS center,
  CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
       ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS scale
FROM {{long_values}} WHERE split = 'train' GROUP BY dataset, column_name
