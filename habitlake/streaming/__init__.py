"""Structured Streaming forms of the landing and fact loading jobs."""
