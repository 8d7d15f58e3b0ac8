SELECT * FROM {{successive_halving}}
