"""Structured Streaming jobs over arriving delivery rows and feed files."""
