-- Every checkpoint applied to the validation rows of its feature set, layer by layer in SQL, with pooled metrics.
WITH s AS {{fit_and_scale_samples}},
w AS (SELECT DISTINCT ON (trial_id, epoch, layer) * FROM weights ORDER BY trial_id, epoch, layer),
last AS (SELECT DISTINCT trial_id, epoch FROM w),
m AS (
  SELECT w.trial_id, w.epoch, st.feature_set, count(*) AS n_layers
  FROM w JOIN last USING (trial_id, epoch) JOIN {{current_trials}} c USING (trial_id) JOIN studies st ON st.study_id = c.study_id
  GROUP BY ALL
),
wl AS (
  SELECT trial_id, epoch, layer, (k - 1) // n_in AS j, (k - 1) % n_in AS i, v FROM (
    SELECT w.trial_id, w.epoch, w.layer, w.n_in, generate_subscripts(w.weight, 1) AS k, unnest(w.weight) AS v
    FROM w JOIN last USING (trial_id, epoch))
),
bl AS (
  SELECT trial_id, epoch, layer, k - 1 AS j, v FROM (
    SELECT w.trial_id, w.epoch, w.layer, generate_subscripts(w.bias, 1) AS k, unnest(w.bias) AS v
    FROM w JOIN last USING (trial_id, epoch))
),
a0 AS (
  SELECT m.trial_id, m.epoch, x.sample_id, x.i, x.a FROM m JOIN (
    SELECT sample_id, dataset, generate_subscripts(features, 1) - 1 AS i, unnest(features) AS a FROM s WHERE split = 'val'
  ) x ON x.dataset = m.feature_set
),
a1 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 0 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a0 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 0 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 0 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a2 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 1 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a1 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 1 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 1 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a3 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 2 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a2 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 2 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 2 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a4 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 3 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a3 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 3 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 3 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a5 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 4 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a4 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 4 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 4 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a6 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 5 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a5 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 5 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 5 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a7 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 6 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a6 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 6 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 6 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a8 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 7 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a7 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 7 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 7 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a9 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 8 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a8 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 8 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 8 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a10 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 9 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a9 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 9 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 9 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
a11 AS (
  SELECT a.trial_id, a.epoch, a.sample_id, wl.j AS i,
    CASE WHEN 10 < any_value(m.n_layers) - 1 THEN greatest(sum(wl.v * a.a) + any_value(b.v), 0)
         ELSE sum(wl.v * a.a) + any_value(b.v) END AS a
  FROM a10 a
  JOIN wl ON wl.trial_id = a.trial_id AND wl.epoch = a.epoch AND wl.layer = 10 AND wl.i = a.i
  JOIN bl b ON b.trial_id = a.trial_id AND b.epoch = a.epoch AND b.layer = 10 AND b.j = wl.j
  JOIN m ON m.trial_id = a.trial_id AND m.epoch = a.epoch
  GROUP BY a.trial_id, a.epoch, a.sample_id, wl.j
),
pred AS (
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a1 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 1
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a2 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 2
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a3 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 3
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a4 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 4
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a5 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 5
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a6 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 6
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a7 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 7
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a8 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 8
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a9 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 9
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a10 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 10
UNION ALL
SELECT a.trial_id, a.epoch, a.sample_id, a.a AS p FROM a11 a JOIN m USING (trial_id, epoch) WHERE m.n_layers = 11
),
r AS (
  SELECT p.trial_id, p.epoch, s.f_1_scaled AS y, p.p, s.f_1_scaled - p.p AS e, CAST(p.p AS VARCHAR) ILIKE '%nan%' AS bad
  FROM pred p JOIN s ON s.sample_id = p.sample_id AND s.split = 'val'
), mm AS (SELECT trial_id, epoch, avg(y) AS ybar, bool_or(bad) AS any_bad FROM r GROUP BY trial_id, epoch)
SELECT r.trial_id, CAST(r.epoch AS INTEGER) AS epoch, count(*) AS n_rows,
  CASE WHEN NOT any_value(mm.any_bad) THEN avg(CASE WHEN abs(e) < 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END) END AS loss,
  CASE WHEN NOT any_value(mm.any_bad) THEN avg(e * e) END AS mse,
  CASE WHEN NOT any_value(mm.any_bad) THEN avg(abs(e)) END AS mae,
  CASE WHEN NOT any_value(mm.any_bad) THEN 100.0 * count(*) FILTER (WHERE abs(e) < 0.1) / count(*) END AS acc,
  CASE WHEN any_value(mm.any_bad) THEN NULL
       WHEN sum((y - mm.ybar) * (y - mm.ybar)) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / sum((y - mm.ybar) * (y - mm.ybar)) END AS r2
FROM r JOIN mm USING (trial_id, epoch) GROUP BY r.trial_id, r.epoch
