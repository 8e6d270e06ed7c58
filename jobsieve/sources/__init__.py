"""Readers of the landed inputs and extractors of candidate rows from payloads."""
