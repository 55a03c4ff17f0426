"""Structured Streaming jobs over price changes and rate responses."""
