"""Structured Streaming jobs over delivered transaction files."""
