"""Structured Streaming queries that keep the batch tables up to date."""
