-- Seeded md5 order within each feature set, cut 70/10/20 in double precision.
WITH clean AS {{clean_samples}},
ordered AS (
  SELECT sample_id, dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS position,
    CAST(count(*) OVER (PARTITION BY dataset) AS DOUBLE) AS n
  FROM clean
)
SELECT sample_id, dataset,
  CASE WHEN position < floor(0.7::DOUBLE * n) THEN 'train'
       WHEN position >= n - ceil((n - floor(0.7::DOUBLE * n)) * (0.2::DOUBLE / (1 - 0.7::DOUBLE))) THEN 'test'
       ELSE 'val' END AS split,
  CAST(position AS BIGINT) AS position
FROM ordered
