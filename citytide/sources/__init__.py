"""Readers for the input tables and writers for documents, record folders and stored tables."""
