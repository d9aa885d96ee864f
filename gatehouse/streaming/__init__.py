"""Structured Streaming jobs: message ingestion, live features, deduplication
and windowed monitors."""
