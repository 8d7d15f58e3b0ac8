-- One row per sample and column (features, then f_1), raw units, with column names.
WITH r AS {{split_rows}},
l AS (
  SELECT sample_id, dataset, split, generate_subscripts(list_append(features, f_1), 1) AS i,
         unnest(list_append(features, f_1)) AS value, len(features) AS w
  FROM r
)
SELECT sample_id, dataset, split, CAST(i - 1 AS INTEGER) AS column_index,
  CASE WHEN i = w + 1 THEN 'f_1'
       WHEN dataset = 'X3' THEN ['zen', 'azi', 'ufac'][i]
       WHEN dataset = 'X4' THEN ['x', 'y', 'z', 'ufac'][i]
       ELSE 'sph_' || CAST(i - 1 AS VARCHAR) END AS column_name,
  value
FROM l
