"""Data quality checks for the client and financial datasets."""
