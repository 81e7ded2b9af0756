"""Data quality checks for the reported metrics."""
