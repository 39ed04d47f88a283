"""Readers and writers: Parquet, CSV, the bronze store and the catalog."""
