"""Readers and writers: CSV, Parquet datasets, topic messages and keyed tables."""
