"""Batch jobs that create, modify or copy an environment's tables."""
