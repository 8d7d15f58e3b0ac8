-- Latest delivery per sample, label normalised, valid rows only.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS rn FROM samples
), normed AS (
  SELECT * EXCLUDE (rn, dataset),
    CASE upper(regexp_replace(dataset, '^\s+|\s+$', '', 'g'))
      WHEN 'X1' THEN 'X1' WHEN 'X2' THEN 'X2' WHEN 'X3' THEN 'X3' WHEN 'X4' THEN 'X4' WHEN 'F-DIN' THEN 'F-din' END AS dataset
  FROM ranked WHERE rn = 1
)
SELECT sample_id, dataset, campaign, zen, azi, x, y, z, ufac, sph, f_1, recorded_at, loaded_at, source_file
FROM normed
WHERE dataset IS NOT NULL AND coalesce((f_1 IS NOT NULL AND NOT (CAST(f_1 AS VARCHAR) ILIKE '%nan%' OR CAST(f_1 AS VARCHAR) ILIKE '%inf%')), false) AND (
  (dataset = 'X3' AND coalesce((zen IS NOT NULL AND NOT (CAST(zen AS VARCHAR) ILIKE '%nan%' OR CAST(zen AS VARCHAR) ILIKE '%inf%')) AND zen >= 0 AND zen <= pi() / 2 AND (azi IS NOT NULL AND NOT (CAST(azi AS VARCHAR) ILIKE '%nan%' OR CAST(azi AS VARCHAR) ILIKE '%inf%')) AND azi >= 0
      AND azi <= 2 * pi() AND (ufac IS NOT NULL AND NOT (CAST(ufac AS VARCHAR) ILIKE '%nan%' OR CAST(ufac AS VARCHAR) ILIKE '%inf%')) AND ufac > 0, false))
  OR (dataset = 'X4' AND coalesce((x IS NOT NULL AND NOT (CAST(x AS VARCHAR) ILIKE '%nan%' OR CAST(x AS VARCHAR) ILIKE '%inf%')) AND (y IS NOT NULL AND NOT (CAST(y AS VARCHAR) ILIKE '%nan%' OR CAST(y AS VARCHAR) ILIKE '%inf%')) AND (z IS NOT NULL AND NOT (CAST(z AS VARCHAR) ILIKE '%nan%' OR CAST(z AS VARCHAR) ILIKE '%inf%')) AND (ufac IS NOT NULL AND NOT (CAST(ufac AS VARCHAR) ILIKE '%nan%' OR CAST(ufac AS VARCHAR) ILIKE '%inf%')) AND ufac > 0, false))
  OR (dataset IN ('X1', 'X2', 'F-din') AND coalesce(
      len(sph) = CASE dataset WHEN 'X1' THEN 5 WHEN 'X2' THEN 6 ELSE 8 END
      AND list_bool_and(list_transform(sph, lambda v: coalesce((v IS NOT NULL AND NOT (CAST(v AS VARCHAR) ILIKE '%nan%' OR CAST(v AS VARCHAR) ILIKE '%inf%')), false))), false))
)
