"""Analytics beyond the standard marts: cohorts, approximate aggregates, segmentation, geography and simple models."""
