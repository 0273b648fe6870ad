"""Data quality checks for delivered, landed and stored data."""
