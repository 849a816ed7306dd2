"""Data sources and sinks: published tables, the lake and shared scratch space."""
