"""Reusable DataFrame transformations designed to stay parallel under heavy key skew."""
