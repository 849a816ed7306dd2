"""Models that are trained on trips, stored in the lake and used to score other trips."""
