-- Largest gap between the cumulative distributions of a campaign and of the training rows, over all values of either.
WITH v AS (SELECT l.*, c.campaign FROM {{long_values}} l JOIN {{clean_samples}} c USING (sample_id)),
train AS (SELECT dataset, column_name, value FROM v WHERE split = 'train'),
campaigns AS (SELECT dataset, campaign, column_name, count(*) AS n_rows, avg(value) AS mean FROM v GROUP BY ALL),
points AS (SELECT DISTINCT dataset, column_name, value FROM v),
grid AS (SELECT p.*, c.campaign, c.n_rows FROM points p JOIN campaigns c USING (dataset, column_name)),
own AS (SELECT dataset, campaign, column_name, value, count(*) AS n FROM v GROUP BY ALL),
fit AS (SELECT dataset, column_name, value, count(*) AS t FROM train GROUP BY ALL),
run AS (
  SELECT g.dataset, g.campaign, g.column_name, g.n_rows,
    sum(coalesce(own.n, 0)) OVER w AS n, sum(coalesce(fit.t, 0)) OVER w AS t
  FROM grid g LEFT JOIN own USING (dataset, campaign, column_name, value) LEFT JOIN fit USING (dataset, column_name, value)
  WINDOW w AS (PARTITION BY g.dataset, g.campaign, g.column_name ORDER BY g.value)
),
sizes AS (SELECT dataset, column_name, count(*) AS n_train FROM train GROUP BY ALL)
SELECT c.dataset, c.campaign, c.column_name, c.n_rows, coalesce(s.n_train, 0) AS n_train,
  (SELECT max(abs(r.n / r.n_rows - r.t / s.n_train)) FROM run r
   WHERE r.dataset = c.dataset AND r.campaign = c.campaign AND r.column_name = c.column_name) AS distance,
  (c.mean - st.center) / st.scale AS mean_shift
FROM campaigns c LEFT JOIN sizes s USING (dataset, column_name) LEFT JOIN {{standard_stats}} st USING (dataset, column_name)
