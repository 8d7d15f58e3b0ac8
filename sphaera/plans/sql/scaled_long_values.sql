-- One row per sample and column of the scaled table (features, then the scaled target).
WITH s AS {{fit_and_scale_samples}},
l AS (
  SELECT sample_id, dataset, split, generate_subscripts(list_append(features, f_1_scaled), 1) AS i,
         unnest(list_append(features, f_1_scaled)) AS value, len(features) AS w
  FROM s
)
SELECT sample_id, dataset, split, CAST(i - 1 AS INTEGER) AS column_index,
  CASE WHEN i = w + 1 THEN 'f_1'
       WHEN dataset = 'X3' THEN ['zen', 'azi', 'ufac'][i]
       WHEN dataset = 'X4' THEN ['x', 'y', 'z', 'ufac'][i]
       ELSE 'sph_' || CAST(i - 1 AS VARCHAR) END AS column_name,
  value
FROM l
