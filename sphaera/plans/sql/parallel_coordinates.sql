WITH r AS {{study_report}},
st AS (SELECT study_id, st, dense_rank() OVER (PARTITION BY study_id ORDER BY st) - 1 AS code FROM (SELECT DISTINCT study_id, st FROM r WHERE st IS NOT NULL)),
bs AS (SELECT study_id, bs, dense_rank() OVER (PARTITION BY study_id ORDER BY bs) - 1 AS code FROM (SELECT DISTINCT study_id, bs FROM r WHERE bs IS NOT NULL)),
l AS (
  SELECT r.study_id, r.trial_number, r.nmae, a.axis, a.axis_order, a.raw_value
  FROM r LEFT JOIN st ON st.study_id = r.study_id AND st.st = r.st LEFT JOIN bs ON bs.study_id = r.study_id AND bs.bs = r.bs,
  LATERAL (VALUES ('st', 0, CAST(st.code AS DOUBLE)), ('nhu', 1, CAST(r.nhu AS DOUBLE)), ('nhl', 2, CAST(r.nhl AS DOUBLE)),
                  ('lr', 3, r.lr), ('bs', 4, CAST(bs.code AS DOUBLE)), ('wd', 5, r.wd), ('do', 6, r."do")) a(axis, axis_order, raw_value)
), rg AS (SELECT study_id, axis, min(raw_value) AS mn, max(raw_value) AS mx FROM l GROUP BY ALL),
f AS (SELECT study_id, mn AS mn0, mx AS mx0 FROM rg WHERE axis = 'st'),
c AS (SELECT study_id, min(nmae) AS cmin, max(nmae) AS cmax FROM r GROUP BY study_id)
SELECT l.study_id, l.trial_number, l.axis, CAST(l.axis_order AS INTEGER) AS axis_order, l.raw_value,
  CASE WHEN l.axis_order = 0 THEN l.raw_value
       WHEN rg.mx <> rg.mn THEN (l.raw_value - rg.mn) / (rg.mx - rg.mn) * (f.mx0 - f.mn0) + f.mn0 END AS position,
  CASE WHEN c.cmax <> c.cmin THEN (l.nmae - c.cmin) / (c.cmax - c.cmin) END AS colour
FROM l JOIN rg USING (study_id, axis) LEFT JOIN f USING (study_id) JOIN c USING (study_id)
