"""Readers and writers: raw dumps, the Parquet lake, the serving catalog, JDBC."""
