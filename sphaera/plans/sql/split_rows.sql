-- Clean samples with split and feature list in model-input order (raw units).
SELECT c.sample_id, c.dataset, s.split, s.position,
  CASE c.dataset WHEN 'X3' THEN [c.zen, c.azi, c.ufac] WHEN 'X4' THEN [c.x, c.y, c.z, c.ufac] ELSE c.sph END AS features,
  c.f_1
FROM {{clean_samples}} c JOIN {{split_samples}} s USING (sample_id)
