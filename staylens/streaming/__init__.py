"""Structured Streaming jobs over arriving review files."""
