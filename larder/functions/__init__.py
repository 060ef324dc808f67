"""Column expressions shared by the jobs: distance, text keys, payload fields, time."""
