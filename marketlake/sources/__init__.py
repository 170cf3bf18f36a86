"""Readers and writers for CSV sources, data lake zones, tables and run logs."""
