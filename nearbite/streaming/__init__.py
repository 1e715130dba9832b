"""Structured Streaming versions of the rating and validation jobs."""
