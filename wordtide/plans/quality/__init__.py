"""Data quality checks for ingest messages, files, rows and timing."""
