"""Structured Streaming jobs over the listing table."""
