"""Structured Streaming versions of the trip reports and the feed ingest."""
