"""Structured Streaming jobs: continuous ingestion, classification and index maintenance."""
