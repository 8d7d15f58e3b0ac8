WITH r AS {{study_report}},
st AS (SELECT st, row_number() OVER (ORDER BY st) - 1 AS code FROM (SELECT DISTINCT st FROM r WHERE st IS NOT NULL)),
bs AS (SELECT bs, row_number() OVER (ORDER BY bs) - 1 AS code FROM (SELECT DISTINCT bs FROM r WHERE bs IS NOT NULL)),
l AS (
  SELECT r.study_id, r.trial_number, a.name, a.place, a.v
  FROM r LEFT JOIN st USING (st) LEFT JOIN bs USING (bs),
  LATERAL (VALUES ('st', 0, CAST(st.code AS DOUBLE)), ('nhu', 1, CAST(r.nhu AS DOUBLE)), ('nhl', 2, CAST(r.nhl AS DOUBLE)), ('lr', 3, r.lr),
                  ('bs', 4, CAST(bs.code AS DOUBLE)), ('wd', 5, r.wd), ('do', 6, r."do"), ('nmae', 7, r.nmae)) a(name, place, v)
), b AS (
  SELECT * FROM (VALUES ('nhu', 32.0::DOUBLE, 1024.0::DOUBLE), ('nhl', 1, 10), ('lr', 1e-5, 1e-3), ('wd', 1e-6, 1e-3), ('do', 0, 0.5), ('nmae', 0, 12.5)) b(name, mn, mx)
  UNION ALL SELECT name, min(v), max(v) FROM l WHERE name IN ('st', 'bs') GROUP BY name
), s AS (SELECT l.*, b.mn, b.mx, CASE WHEN b.mx <> b.mn THEN (l.v - b.mn) / (b.mx - b.mn) END AS share FROM l JOIN b USING (name))
SELECT w.study_id, w.trial_number, w.name AS leading, a.name AS axis, CAST(a.place - CASE WHEN a.place > w.place THEN 1 ELSE 0 END AS INTEGER) AS axis_order,
  a.v AS raw_value,
  CASE WHEN a.name = f.name THEN a.v ELSE a.share * (f.mx - f.mn) + f.mn END AS position,
  CASE WHEN w.name = 'nmae' THEN (w.v - 1) / 9 ELSE w.share END AS colour
FROM s w JOIN s a ON a.study_id = w.study_id AND a.trial_number = w.trial_number AND a.name <> w.name
JOIN b f ON f.name = CASE WHEN w.name = 'st' THEN 'nhu' ELSE 'st' END
