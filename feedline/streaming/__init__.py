"""Structured Streaming jobs: feed ingest, dead letters, unified stream, progress metrics."""
