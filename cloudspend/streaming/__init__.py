"""Continuous ingestion of landed feeds with Structured Streaming."""
