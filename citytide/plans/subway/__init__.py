"""Analyses of the subway arrival log."""
