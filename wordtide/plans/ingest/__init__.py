"""Post ingestion: polling feeds, publishing messages, and converting and crawling the raw zone."""
