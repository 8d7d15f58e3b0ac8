SELECT sample_id, dataset, split, CAST(features AS FLOAT[]) AS features, CAST(f_1_scaled AS FLOAT) AS target
FROM {{fit_and_scale_samples}}
