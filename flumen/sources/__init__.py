"""Readers: Parquet tables, text files and message-log topics (batch or stream)."""
