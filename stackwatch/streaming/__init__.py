"""Structured Streaming versions of the hourly job and the readings ingest."""
