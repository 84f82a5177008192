"""Data quality reports on the loaded data, to review before relying on match results."""
