"""Structured Streaming jobs. Each job stores its checkpoint and outputs in a single directory."""
