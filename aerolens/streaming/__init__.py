"""Structured Streaming jobs over flight rows landing as files."""
