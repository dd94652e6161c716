"""Data quality checks on staged and stored data."""
