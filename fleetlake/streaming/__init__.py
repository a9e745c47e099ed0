"""Structured Streaming jobs for feed ingestion, publishing and real-time analytics."""
