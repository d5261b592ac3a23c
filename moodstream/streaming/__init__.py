"""Structured Streaming jobs over the raw and result streams."""
