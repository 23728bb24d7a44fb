"""Analyses of the hourly zone facts: typical-day profile variants and hourly time series."""
