"""Structured Streaming jobs over the landing area."""
