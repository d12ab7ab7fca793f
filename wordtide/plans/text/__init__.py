"""Text cleaning, tokenization and type casting for posts."""
