"""Parameterised reports over the gold tables, run individually or in batch from a request log."""
