"""Spark jobs for client extracts, campaign audiences and related data quality checks."""

__version__ = "0.1.0"
