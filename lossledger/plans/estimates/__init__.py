"""Estimates with known error bounds, from sketches that are far smaller than the data."""
