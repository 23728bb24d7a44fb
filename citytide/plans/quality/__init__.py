"""Data quality checks for missing, inconsistent, malformed or stale input data."""
