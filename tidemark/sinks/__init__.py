"""Parquet and text sinks with atomic writes."""
