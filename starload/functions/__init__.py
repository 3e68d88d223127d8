"""Column expressions shared across jobs, implemented with built-in Spark functions only."""
