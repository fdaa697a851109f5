"""Sinks for call data: the warehouse, CSV exports and SQL databases."""
