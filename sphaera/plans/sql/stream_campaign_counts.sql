WITH d AS (SELECT DISTINCT ON (sample_id, loaded_at) * FROM samples ORDER BY sample_id, loaded_at)
SELECT campaign, date_trunc('day', recorded_at) AS window_start, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
  count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3.6e9 > 24) AS n_late
FROM d GROUP BY ALL
