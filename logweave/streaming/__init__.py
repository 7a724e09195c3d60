"""Structured Streaming jobs: windowed reports, sessions, ingestion, daily totals."""
