"""Readers and writers for input tables, document folders, CSV exports and stored results."""
