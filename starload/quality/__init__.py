"""Source data quality checks and audits of rows that the loads drop, duplicate or leave stale."""
