"""Structured Streaming twins of the maintenance jobs."""
