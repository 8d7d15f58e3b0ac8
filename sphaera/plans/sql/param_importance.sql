WITH l AS (
  SELECT p.*, CASE WHEN parameter IN ('lr', 'weight_decay') THEN log10(num) ELSE num END AS x
  FROM {{complete_params}} p
  WHERE study_id IN (SELECT study_id FROM {{complete_params}} GROUP BY study_id HAVING count(DISTINCT trial_number) >= 2)
), r AS (
  SELECT study_id, parameter, min(x) AS lo, max(x) AS hi, avg(objective) AS mean FROM l GROUP BY ALL
), g AS (
  SELECT l.study_id, l.parameter, r.mean,
    CASE WHEN l.parameter IN ('width_type', 'batch_size') THEN coalesce(l.text, CAST(l.num AS VARCHAR))
         WHEN r.hi = r.lo THEN '0'
         ELSE CAST(least(floor((l.x - r.lo) / (r.hi - r.lo) * 5), 4) AS VARCHAR) END AS grp,
    l.objective
  FROM l JOIN r USING (study_id, parameter)
), e AS (
  SELECT study_id, parameter, sum(n * (gm - mean) * (gm - mean)) AS effect
  FROM (SELECT study_id, parameter, grp, any_value(mean) AS mean, count(*) AS n, avg(objective) AS gm FROM g GROUP BY ALL)
  GROUP BY ALL
)
SELECT study_id, parameter, effect,
  CASE WHEN sum(effect) OVER (PARTITION BY study_id) <> 0 THEN effect / sum(effect) OVER (PARTITION BY study_id) END AS importance
FROM e
