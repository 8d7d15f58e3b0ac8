-- Standard-scaler statistics per dataset and column over training rows.
SELECT dataset, column_index, column_name, avg(value) AS center,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM {{long_values}} WHERE split = 'train'
GROUP BY dataset, column_index, column_name
