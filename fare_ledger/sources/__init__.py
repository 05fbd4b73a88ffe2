"""Readers and writers for Parquet tables, XML feeds, document files, databases and job state."""
