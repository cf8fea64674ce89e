"""Readers and writers: Parquet folders, catalog tables, CSV lines, JDBC."""
