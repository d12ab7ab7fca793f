"""Batch jobs, with one package per subject area.

In each package, the job modules take DataFrames and paths, ``queries`` binds the jobs to a directory of input
tables, and ``sql`` holds the equivalent DuckDB queries that the tests use as a reference.
"""
