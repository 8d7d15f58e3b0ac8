WITH l AS (SELECT * FROM {{scaled_long_values}} WHERE column_name <> 'f_1'),
st AS (
  SELECT dataset, split, column_name, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM l GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0
), g AS (
  SELECT st.*, k, lo + k * (hi - lo) / 199.0 AS x, sd * pow(n, -0.2) AS h FROM st, range(200) t(k)
)
SELECT g.dataset, g.split, g.column_name, CAST(g.k AS INTEGER) AS k, g.x,
  sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (any_value(g.n) * g.h * sqrt(2 * pi())) AS density, g.h AS bandwidth
FROM g JOIN l USING (dataset, split, column_name)
GROUP BY g.dataset, g.split, g.column_name, g.k, g.x, g.h
