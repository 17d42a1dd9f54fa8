"""Readers and writers: Parquet tables, CSV archives, landing and stage folders."""
