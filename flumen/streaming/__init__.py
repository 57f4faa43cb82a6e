"""Structured Streaming jobs: topic ingestion into stores, merges and running counts."""
