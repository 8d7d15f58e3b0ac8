WITH s AS {{scored_predictions}},
st AS (
  SELECT trial_id, count(*) AS n, stddev_samp(e) AS sd,
    CASE WHEN min(e) = max(e) THEN min(e) - 0.5 ELSE min(e) END AS lo0,
    CASE WHEN min(e) = max(e) THEN max(e) + 0.5 ELSE max(e) END AS hi0
  FROM s GROUP BY trial_id
), st2 AS (
  SELECT *, (hi0 - lo0) / 30.0 AS w, CASE WHEN n >= 2 AND sd > 0 THEN sd * pow(n, -0.2) END AS h FROM st
), bins AS (SELECT st2.*, b FROM st2, range(30) t(b)),
counts AS (
  SELECT s.trial_id, CAST(least(floor((s.e - st2.lo0) / st2.w), 29) AS INTEGER) AS b, count(*) AS c
  FROM s JOIN st2 USING (trial_id) GROUP BY ALL
), kde AS (
  SELECT bins.trial_id, bins.b, sum(exp(-0.5 * pow((bins.lo0 + (bins.b + 0.5) * bins.w - s.e) / bins.h, 2))) AS k
  FROM bins JOIN s USING (trial_id) WHERE bins.h IS NOT NULL GROUP BY ALL
)
SELECT bins.trial_id, CAST(bins.b AS INTEGER) AS bin_index, bins.lo0 + bins.b * bins.w AS lo, bins.lo0 + (bins.b + 1) * bins.w AS hi,
  coalesce(counts.c, 0) AS n_in_bin,
  CASE WHEN bins.h IS NOT NULL THEN bins.w * kde.k / (bins.h * sqrt(2 * pi())) END AS kde_count
FROM bins LEFT JOIN counts ON counts.trial_id = bins.trial_id AND counts.b = bins.b
LEFT JOIN kde ON kde.trial_id = bins.trial_id AND kde.b = bins.b
