"""Structured Streaming versions of the feed and revision jobs."""
