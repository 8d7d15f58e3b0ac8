SELECT dataset, ufac, count(*) AS n_samples FROM {{clean_samples}} WHERE dataset IN ('X3', 'X4') GROUP BY dataset, ufac
