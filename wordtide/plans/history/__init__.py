"""Jobs that maintain the curated zone and its derived tables."""
