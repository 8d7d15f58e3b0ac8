SELECT trial_id, CAST(least(floor(degrees(zen) / 10), 8) AS INTEGER) AS zen_bin,
  CAST(least(floor(degrees(azi) / 30), 11) AS INTEGER) AS azi_bin,
  count(*) AS n_rows, avg(abs(e)) AS mae, avg(e) AS mean_residual
FROM {{angular_scored}} GROUP BY ALL
