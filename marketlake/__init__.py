"""Marketplace analytics on Spark: Bronze, Silver and Gold layers and reports built from raw extracts."""

__version__ = "0.1.0"
