"""Readers and writers: the given tables, text, JSON, Parquet, catalog tables and JDBC."""
