"""Shared column expressions for wall-clock timestamps, monetary amounts and strict string parsing."""
