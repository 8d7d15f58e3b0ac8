WITH s AS (
  SELECT *, CASE upper(regexp_replace(dataset, '^\s+|\s+$', '', 'g'))
      WHEN 'X1' THEN 'X1' WHEN 'X2' THEN 'X2' WHEN 'X3' THEN 'X3' WHEN 'X4' THEN 'X4' WHEN 'F-DIN' THEN 'F-din'
      ELSE dataset END AS label
  FROM samples
), c AS (
  SELECT label, count(*) AS n_rows,
    count(*) FILTER (WHERE zen IS NULL OR (CAST(zen AS VARCHAR) ILIKE '%nan%')) AS zen,
    count(*) FILTER (WHERE azi IS NULL OR (CAST(azi AS VARCHAR) ILIKE '%nan%')) AS azi,
    count(*) FILTER (WHERE x IS NULL OR (CAST(x AS VARCHAR) ILIKE '%nan%')) AS x,
    count(*) FILTER (WHERE y IS NULL OR (CAST(y AS VARCHAR) ILIKE '%nan%')) AS y,
    count(*) FILTER (WHERE z IS NULL OR (CAST(z AS VARCHAR) ILIKE '%nan%')) AS z,
    count(*) FILTER (WHERE ufac IS NULL OR (CAST(ufac AS VARCHAR) ILIKE '%nan%')) AS ufac,
    count(*) FILTER (WHERE sph IS NULL OR coalesce(list_bool_or(list_transform(sph, lambda v: coalesce(CAST(v AS VARCHAR) ILIKE '%nan%', false))), false)) AS sph,
    count(*) FILTER (WHERE f_1 IS NULL OR (CAST(f_1 AS VARCHAR) ILIKE '%nan%')) AS f_1
  FROM s GROUP BY label
)
SELECT label AS dataset, column_name, n_rows, n_missing
FROM c UNPIVOT (n_missing FOR column_name IN (zen, azi, x, y, z, ufac, sph, f_1))
