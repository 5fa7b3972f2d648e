"""End-to-end batch jobs.  Each public job takes ``(spark, base_dir)``, where
``base_dir`` holds the raw tables as ``<name>.parquet``, and returns a DataFrame.
DuckDB SQL beside a job states the same result over the raw
tables; the test suite compares the two."""
