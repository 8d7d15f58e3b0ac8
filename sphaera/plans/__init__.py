"""Jobs of the workload: each reads the tables in a folder and returns its result table."""
