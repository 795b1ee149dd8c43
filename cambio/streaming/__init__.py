"""Structured Streaming versions of the spread, ingest and aggregate jobs."""
