"""Incremental jobs. Each is a Structured Streaming query that resumes from its own checkpoint."""
