"""Structured Streaming jobs for continuously arriving files and rows."""
