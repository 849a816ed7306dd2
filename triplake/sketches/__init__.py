"""Estimates with known error bounds: quantiles, distinct counts, heavy hitters and a weighted sample."""
