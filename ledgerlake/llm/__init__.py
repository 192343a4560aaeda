"""Operators that turn a crawl into training data: scoring, scanning, dedup and encoding."""
