"""Helpers for field parsing, JSON and CSV text, money, UTC dates and rate-matrix arithmetic."""
