"""Structured Streaming jobs over submitted texts."""
