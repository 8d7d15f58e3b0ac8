WITH l AS {{long_values}}, st AS {{standard_stats}},
scaled AS (
  SELECT l.sample_id, l.dataset, l.split, l.column_index, l.column_name, (l.value - st.center) / st.scale AS v
  FROM l JOIN st USING (dataset, column_index)
)
SELECT sample_id, dataset, split,
  list(v ORDER BY column_index) FILTER (WHERE column_name <> 'f_1') AS features,
  max(v) FILTER (WHERE column_name = 'f_1') AS f_1_scaled
FROM scaled GROUP BY sample_id, dataset, split
