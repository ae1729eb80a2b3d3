"""Jobs: each reads the tables it needs from a data folder and returns the
result DataFrame.  Reference SQL beside a job states the same result for
DuckDB over the same tables (registered as views under their names)."""
