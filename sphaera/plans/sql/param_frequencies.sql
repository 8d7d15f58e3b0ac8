WITH c AS {{current_trials}},
l AS (
  SELECT study_id, parameter, num, text, round(num, 3) AS r FROM (
    SELECT study_id, 'lr' AS parameter, lr AS num, NULL AS text FROM c
    UNION ALL SELECT study_id, 'batch_size', batch_size, NULL FROM c
    UNION ALL SELECT study_id, 'weight_decay', weight_decay, NULL FROM c
    UNION ALL SELECT study_id, 'hidden_layers', hidden_layers, NULL FROM c
    UNION ALL SELECT study_id, 'hidden_units', hidden_units, NULL FROM c
    UNION ALL SELECT study_id, 'width_type', NULL, width_type FROM c
    UNION ALL SELECT study_id, 'drop_out', drop_out, NULL FROM c
  ) WHERE num IS NOT NULL OR text IS NOT NULL
), info AS (
  SELECT study_id, parameter, count(DISTINCT num) AS d, min(r) AS rmin, max(r) AS rmax FROM l WHERE num IS NOT NULL GROUP BY ALL
), texts AS (
  SELECT study_id, parameter, 'value' AS kind, CAST(dense_rank() OVER (PARTITION BY study_id, parameter ORDER BY text) - 1 AS INTEGER) AS bucket,
    text AS text_value, CAST(NULL AS DOUBLE) AS num_value, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi, n_values
  FROM (SELECT study_id, parameter, text, count(*) AS n_values FROM l WHERE text IS NOT NULL GROUP BY ALL)
), vals AS (
  SELECT study_id, parameter, 'value' AS kind, CAST(dense_rank() OVER (PARTITION BY study_id, parameter ORDER BY r) - 1 AS INTEGER) AS bucket,
    CAST(NULL AS VARCHAR) AS text_value, r AS num_value, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi, n_values
  FROM (SELECT l.study_id, l.parameter, l.r, count(*) AS n_values FROM l JOIN info USING (study_id, parameter) WHERE info.d <= 20 GROUP BY ALL)
), edges AS (
  SELECT study_id, parameter,
    CASE WHEN rmin = rmax THEN rmin - 0.5 ELSE rmin END AS lo0, CASE WHEN rmin = rmax THEN rmax + 0.5 ELSE rmax END AS hi0
  FROM info WHERE d > 20
), counted AS (
  SELECT l.study_id, l.parameter, CAST(least(floor((l.r - e.lo0) / ((e.hi0 - e.lo0) / 20.0)), 19) AS INTEGER) AS bucket, count(*) AS n
  FROM l JOIN edges e USING (study_id, parameter) GROUP BY ALL
), bins AS (
  SELECT e.study_id, e.parameter, 'bin' AS kind, CAST(b AS INTEGER) AS bucket, CAST(NULL AS VARCHAR) AS text_value,
    CAST(NULL AS DOUBLE) AS num_value, e.lo0 + b * (e.hi0 - e.lo0) / 20.0 AS lo, e.lo0 + (b + 1) * (e.hi0 - e.lo0) / 20.0 AS hi,
    coalesce(c.n, 0) AS n_values
  FROM edges e CROSS JOIN range(20) t(b) LEFT JOIN counted c ON c.study_id = e.study_id AND c.parameter = e.parameter AND c.bucket = b
)
SELECT * FROM texts UNION ALL SELECT * FROM vals UNION ALL SELECT * FROM bins
