"""Readers and writers: Parquet tables, CSV files, JDBC, and the job warehouse."""
