"""Structured Streaming forms of the time-driven jobs."""
