WITH d AS (SELECT DISTINCT campaign, sample_id, loaded_at, recorded_at FROM samples),
l AS (SELECT *, (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3.6e9 AS h FROM d)
SELECT campaign, count(*) AS n_rows, count(*) FILTER (WHERE h > 24) AS n_late,
  count(*) FILTER (WHERE h > 24) / count(*) AS late_share, max(h) AS max_lateness_hours,
  min(recorded_at) AS first_recorded_at, max(loaded_at) AS last_loaded_at
FROM l GROUP BY campaign
