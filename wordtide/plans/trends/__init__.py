"""Keyword frequencies and trends over time."""
