"""Readers and writers: raw Parquet tables, landed responses and table sinks."""
