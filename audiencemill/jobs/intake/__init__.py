"""Jobs that ingest and validate delivered CSV files."""
