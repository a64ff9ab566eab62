"""The warehouse's inputs: change feeds, lookups, extracts and CSV files."""
