"""Structured Streaming jobs that keep keyed tables up to date."""
