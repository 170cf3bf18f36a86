"""Batch jobs. Each takes a `Lake`, reads and writes its zones, and is safe to rerun."""
