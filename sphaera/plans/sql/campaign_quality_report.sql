WITH d AS (
  SELECT campaign, count(*) AS n_rows, count(DISTINCT (sample_id, loaded_at)) AS n_distinct_rows,
    count(DISTINCT sample_id) AS n_samples
  FROM samples GROUP BY campaign
), r AS (
  SELECT campaign, count(*) AS n_redelivered FROM (
    SELECT campaign, sample_id FROM samples GROUP BY campaign, sample_id HAVING count(DISTINCT loaded_at) >= 2
  ) GROUP BY campaign
), v AS (SELECT campaign, count(*) AS n_valid FROM {{clean_samples}} GROUP BY campaign)
SELECT d.campaign, d.n_rows, d.n_distinct_rows, d.n_samples, coalesce(r.n_redelivered, 0) AS n_redelivered,
  coalesce(v.n_valid, 0) AS n_valid, coalesce(v.n_valid, 0) / d.n_samples AS valid_share
FROM d LEFT JOIN r USING (campaign) LEFT JOIN v USING (campaign)
