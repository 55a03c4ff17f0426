"""Batch jobs: currency refresh, price loads and published views."""
