"""Lazy DataFrame plans from Silver tables to facts, marts, analyses, measures and report datasets."""
