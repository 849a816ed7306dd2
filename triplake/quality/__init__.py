"""Data quality checks for records rejected by cleaning and for anomalies in the cleaned trips."""
