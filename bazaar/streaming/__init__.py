"""Structured Streaming jobs over arriving mail files."""
