"""File-arrival ingestion and per-batch quality gates and merges with Structured Streaming."""
