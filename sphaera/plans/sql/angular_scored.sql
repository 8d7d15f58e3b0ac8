-- Scored predictions joined to clean X3/X4 samples, with zenith and azimuth (X4 from its direction).
SELECT s.*, c.dataset, c.ufac,
  CASE WHEN c.dataset = 'X3' THEN c.zen ELSE acos(c.z / sqrt(c.x * c.x + c.y * c.y + c.z * c.z)) END AS zen,
  CASE WHEN c.dataset = 'X3' THEN c.azi
       ELSE CASE WHEN atan2(c.y, c.x) < 0 THEN atan2(c.y, c.x) + 2 * pi() ELSE atan2(c.y, c.x) END END AS azi
FROM {{scored_predictions}} s JOIN {{clean_samples}} c ON c.sample_id = s.sample_id AND c.dataset IN ('X3', 'X4')
