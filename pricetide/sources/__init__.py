"""Readers for the raw inputs, and the tables and files that the jobs write."""
