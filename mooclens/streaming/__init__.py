"""Structured Streaming jobs over snapshot and page feeds."""
