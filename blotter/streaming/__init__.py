"""Structured Streaming jobs over arriving incident extract files."""
