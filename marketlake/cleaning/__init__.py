"""Deduplication, type casting and validation of raw string data."""
