"""Readers and writers: parquet tables, JSON lines, message topics and the prediction store."""
