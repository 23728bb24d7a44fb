"""Analyses of the bus and parking feeds."""
