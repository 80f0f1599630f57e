"""Data quality checks for incomplete, inconsistent or incorrect feed data."""
