WITH s AS {{split_samples}},
ranked AS (
  SELECT dataset, split, sample_id,
    row_number() OVER (PARTITION BY dataset, split ORDER BY
      CASE WHEN split = 'train' THEN md5('42:1:' || CAST(sample_id AS VARCHAR)) END, position, sample_id) - 1 AS rnk
  FROM s
)
SELECT dataset, split, sample_id, CAST(rnk // 512 AS BIGINT) AS batch_id, CAST(rnk % 512 AS INTEGER) AS batch_pos FROM ranked
