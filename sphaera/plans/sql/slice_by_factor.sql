SELECT sample_id, zen, azi, f_1 FROM {{clean_samples}} WHERE dataset = 'X3' AND ufac = 100.0
