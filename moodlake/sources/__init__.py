"""Readers: Parquet tables, topic envelopes (batch and stream) and CSV files."""
