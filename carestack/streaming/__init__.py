"""Structured Streaming ingestion of bundle rows."""
