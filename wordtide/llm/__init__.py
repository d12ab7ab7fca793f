"""Prepare language model training data from a document corpus. See README.md in this directory."""
