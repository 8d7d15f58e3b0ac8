SELECT dataset, split, count(*) AS n_rows,
  CAST(CASE dataset WHEN 'X3' THEN 4 WHEN 'X4' THEN 5 WHEN 'X1' THEN 6 WHEN 'X2' THEN 7 ELSE 9 END AS INTEGER) AS n_columns
FROM {{split_samples}} GROUP BY dataset, split
