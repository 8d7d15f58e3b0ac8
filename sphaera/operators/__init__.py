"""DataFrame operators of the workload. Each takes and returns DataFrames."""
