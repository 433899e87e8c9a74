"""Structured Streaming jobs: incremental ingestion and running aggregates."""
