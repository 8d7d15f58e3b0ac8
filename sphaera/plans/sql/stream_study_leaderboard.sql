SELECT * FROM {{best_trial}}
