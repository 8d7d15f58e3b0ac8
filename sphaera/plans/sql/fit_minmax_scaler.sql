SELECT dataset, column_name, 'minmax' AS method, min(value) AS center,
  CASE WHEN max(value) - min(value) = 0 THEN 1.0 ELSE max(value) - min(value) END AS scale
FROM {{long_values}} WHERE split = 'train' GROUP BY dataset, column_name
