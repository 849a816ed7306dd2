"""Exact analytics on cleaned trips: demand, fares, routes and fleet utilisation."""
