WITH r AS {{split_rows}},
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY position) AS rn FROM r)
SELECT dataset, split, position, sample_id, f_1 FROM ranked WHERE rn <= 5
