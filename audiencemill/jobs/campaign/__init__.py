"""Email campaign reporting and audit jobs."""
