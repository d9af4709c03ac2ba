"""Structured Streaming jobs over landed drop files: incremental ingest of
typed lines, a streaming quarantine, and running aggregates."""
