"""Data sources and sinks: landing folders, stored tables and scratch space."""
